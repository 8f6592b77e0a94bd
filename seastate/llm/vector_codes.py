"""Compress vectors to short codes: each part of a vector becomes a codebook entry's number.

The nearest entry is found by an equal-average search. Two vectors whose
component sums differ by ``g`` are at least ``g`` squared over their width apart
(squared), so entries are sorted by their sums, and the search starts at the
part's own sum and expands to both sides. It ends once that gap alone exceeds
the best distance; an equal one might still hold a tie with a smaller number.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from seastate.llm.sums import group_sums, matrix
from seastate.storage import cut_lineage

_FOUND = T.StructType([T.StructField("codes", T.ArrayType(T.IntegerType())), T.StructField("error", T.LongType())])


class Codebook:
    """Entries for one part of the vectors, sorted by their component sums."""

    def __init__(self, entries: np.ndarray):
        self.entries = entries
        self.order = np.argsort(entries.sum(1), kind="stable")
        self.sums = entries.sum(1)[self.order]

    def nearest(self, parts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Number of the nearest entry, the smaller one of equals, and the squared distance to it."""
        own, width = parts.sum(1), parts.shape[1]
        ends = np.r_[-np.inf, self.sums, np.inf]  # beyond both ends nothing is near
        below = np.searchsorted(self.sums, own)  # in ``ends``, the entry below the part's sum
        above = below + 1
        best, number = np.full(len(parts), np.inf), np.full(len(parts), len(self.sums))
        rows = np.arange(len(parts))
        while len(rows):
            down, up = own[rows] - ends[below[rows]], ends[above[rows]] - own[rows]
            open_ = np.minimum(down, up) ** 2 <= best[rows] * width
            open_ &= np.isfinite(np.minimum(down, up))
            rows, lower = rows[open_], (down <= up)[open_]
            entry = self.order[np.where(lower, below[rows], above[rows]) - 1]
            below[rows] -= lower
            above[rows] += ~lower
            distance = ((parts[rows] - self.entries[entry]) ** 2).sum(1)
            closer = (distance < best[rows]) | ((distance == best[rows]) & (entry < number[rows]))
            best[rows[closer]], number[rows[closer]] = distance[closer], entry[closer]
        return number, best


def encode(vectors: DataFrame, parts: int = 8, entries: int = 16, rounds: int = 6, key: str = "vec_id",
           vector: str = "vector", keep: Sequence[str] = ()) -> tuple[DataFrame, list[list[list[int]]]]:
    """``key``, the columns to ``keep``, ``codes`` and ``error`` of each vector; and the codebook of each part.

    Vectors are arrays of whole numbers, all of one width that ``parts`` divides,
    whose squared lengths stay below 2^50, so that distances are exact. NULL
    vectors take no part. A codebook starts as that part of the vectors with the
    smallest ids; with fewer vectors it has fewer entries. Each round moves the
    entries to the means of their parts, rounded down; an unused one stays.
    ``error`` is the squared distance between a vector and what its codes stand
    for. Repeated rows count each time.
    """
    spark = vectors.sparkSession
    rows = cut_lineage(vectors.select(key, *keep, F.col(vector).alias("v")).where("v is not null"))
    first = [r["v"] for r in rows.orderBy(F.col(key).asc_nulls_last(), "v").limit(entries).collect()]
    schema = T.StructType(rows.schema.fields[:-1] + _FOUND.fields)
    if not first:
        return spark.createDataFrame([], schema), []
    if len(first[0]) % parts:
        raise ValueError(f"vectors of {len(first[0])} components can't be cut into {parts} equal parts")
    width = len(first[0]) // parts
    books = [np.array(first, np.float64)[:, p * width:(p + 1) * width] for p in range(parts)]

    def search(books: list[Codebook], vectors: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        points = matrix(vectors, parts * width)
        for place, book in enumerate(books):
            part = points[:, place * width:(place + 1) * width]
            number, distance = book.nearest(part)
            yield number, part, distance.astype(np.int64)

    for _ in range(rounds):
        sent = spark.sparkContext.broadcast([Codebook(b) for b in books])
        read = lambda batch, sent=sent: ((place * len(first) + number, part, distance) for place, (number, part, distance)
                                         in enumerate(search(sent.value, batch.column(0))))
        for group, found in group_sums(rows.select("v"), parts * len(first), width, read).items():
            books[group // len(first)][group % len(first)] = found.means()
    sent = spark.sparkContext.broadcast([Codebook(b) for b in books])

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = list(search(sent.value, batch.column(batch.num_columns - 1)))
            codes = np.stack([number for number, _, _ in found], 1).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:-1], pa.array(list(codes), pa.list_(pa.int32())), pa.array(sum(f[2] for f in found))],
                schema.names)

    return rows.mapInArrow(write, schema), [[[int(x) for x in entry] for entry in book] for book in books]
