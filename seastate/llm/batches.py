"""Helpers shared by the operators that work on Arrow batches of texts."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type

#: Bytes of text that one step of an operator holds as Python objects.
SLICE_BYTES = 1 << 19
#: Bytes that Spark sends to a Python worker at once, at most, but for a longer row.
BATCH_BYTES = 4 << 20

_HASHES = 1 << 62


def bound_batches(spark: SparkSession) -> None:
    """Make Spark cut Arrow batches by ``BATCH_BYTES``, unless the session sets a limit of its own.

    The setting stays, as Spark reads it when a job starts. Batches that are cut
    by rows alone hold 64 MB of texts, once in the executor and once in each worker.
    """
    name = "spark.sql.execution.arrow.maxBytesPerBatch"
    if spark.conf.get(name, None) is None:
        spark.conf.set(name, f"{BATCH_BYTES}b")


def keyed_text(docs: DataFrame, key: str, text: str) -> DataFrame:
    """Only the two columns an operator reads; a NULL text becomes empty."""
    bound_batches(docs.sparkSession)
    return docs.select(F.col(key), F.coalesce(F.col(text), F.lit("")).alias(text))


def slices(batches: Iterable[pa.RecordBatch], column: int = 1,
           limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches into runs of rows holding about ``limit`` bytes of ``column``.

    A row is never cut: one that is longer than the limit forms its own run.
    Memory of earlier batches goes back to the system, as workers live on.
    """
    for batch in batches:
        if not batch.num_rows:
            continue
        ends = np.cumsum(pc.binary_length(batch.column(column)).to_numpy(zero_copy_only=False))
        start = 0
        while start < batch.num_rows:
            before = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, before + limit, side="right")))
            yield batch.slice(start, stop - start)
            start = stop
        pa.default_memory_pool().release_unused()


def sampled(key: Column, rows: int, wanted: int) -> Column:
    """Whether a hash of ``key`` puts a row among about ``wanted`` of ``rows``; always true if there are no more."""
    if rows <= wanted:
        return F.lit(True)
    return F.pmod(F.xxhash64(key), F.lit(_HASHES)) < wanted * _HASHES // rows


def read_file(path: str) -> bytes:
    """Contents of a vocabulary file, read once on the driver and sent to the tasks."""
    with open(path, "rb") as f:
        return f.read()


def text_function(make: Callable[[], Callable[[list[str]], list]],
                  returns: T.DataType) -> Callable[[Column], Column]:
    """A column function of texts that Spark applies in Arrow batches.

    ``make`` runs once in each task and gives the function that maps some texts
    to as many results. NULL texts reach it as empty ones.
    """
    kind = to_arrow_type(returns)
    bound_batches(SparkSession.active())

    @F.arrow_udf(returns)
    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        function = make()
        for texts in batches:
            filled = pa.RecordBatch.from_arrays([pc.fill_null(texts, "")], ["text"])
            found = [pa.array(function(part.column(0).to_pylist()), kind) for part in slices([filled], 0)]
            yield pa.concat_arrays(found) if found else pa.array([], kind)

    return apply
