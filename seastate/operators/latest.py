"""Latest-version-wins deduplication of append-only tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str],
                   keep: Sequence[str] | None = None) -> DataFrame:
    """Keep, for every key, the whole row that is greatest by ``order``.

    NULL key values group together. Every ``order`` column sorts descending
    with NULLs last, and the columns together break every tie between
    non-identical rows, so the result is deterministic. The ``row_number``
    filter plans as a partial ``WindowGroupLimit`` before the shuffle, so map
    tasks already drop superseded copies, and as a final one after it.
    """
    w = Window.partitionBy(*keys).orderBy(*[F.col(c).desc_nulls_last() for c in order])
    out = (df.withColumn("_version_rank", F.row_number().over(w))
             .where(F.col("_version_rank") == 1))
    cols = list(keep) if keep is not None else [c for c in df.columns]
    return out.select(*cols)
