"""Neighbour rows in per-key time order without one task per key.

Gaps, runs and interpolation all need each row's predecessor or successor
within a station. A window partitioned by station alone would sort a whole
station's history in a single task; here rows are windowed per
(key, day), and only the first (or last) row of a day looks across the day
boundary, through a summary with one row per (key, day).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def with_neighbour(df: DataFrame, by: Sequence[str], time_col: str, values: Sequence[str],
                   direction: str = "previous", prefix: str | None = None) -> DataFrame:
    """Add ``<prefix><time_col>`` and ``<prefix><value>`` of the previous (or next)
    row of the same ``by`` key in ``time_col`` order.

    ``time_col`` must be non-NULL and unique within a key. The first (last)
    row of a key gets NULLs.
    """
    if direction not in ("previous", "next"):
        raise ValueError("direction must be 'previous' or 'next'")
    by = list(by)
    prefix = prefix if prefix is not None else ("prev_" if direction == "previous" else "next_")
    fwd = direction == "previous"
    packed = F.struct(F.col(time_col).alias("t"), *[F.col(v).alias(v) for v in values])

    d = df.withColumn("_day", F.col(time_col).cast("date"))
    w_in = Window.partitionBy(*by, "_day").orderBy(time_col)
    shift = F.lag if fwd else F.lead
    d = d.withColumn("_in_day", shift(packed, 1).over(w_in))

    # One row per (key, day): its boundary row, then shifted across days.
    edge_agg = F.max_by if fwd else F.min_by
    days = d.groupBy(*by, "_day").agg(edge_agg(packed, F.col(time_col)).alias("_edge"))
    w_days = Window.partitionBy(*by).orderBy("_day")
    days = days.withColumn("_cross", shift("_edge", 1).over(w_days)).drop("_edge")

    out = d.join(days, [*by, "_day"], "left").withColumn(
        "_nb", F.coalesce("_in_day", "_cross"))
    return out.select(
        *df.columns,
        F.col("_nb.t").alias(prefix + time_col),
        *[F.col("_nb")[v].alias(prefix + v) for v in values])


def running_count(df: DataFrame, by: Sequence[str], time_col: str, flag: str,
                  out: str) -> DataFrame:
    """Add ``out``: how many rows of the same key up to and including this one, in
    ``time_col`` order, have ``flag`` true (NULL counts as false).

    Counts are taken per (key, day) and offset by the totals of earlier days,
    which come from a one-row-per-(key, day) summary.
    """
    by = list(by)
    d = df.withColumn("_day", F.col(time_col).cast("date")).withColumn(
        "_f", F.coalesce(F.col(flag).cast("long"), F.lit(0)))
    w_in = (Window.partitionBy(*by, "_day").orderBy(time_col)
            .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    d = d.withColumn("_local", F.sum("_f").over(w_in))
    days = d.groupBy(*by, "_day").agg(F.sum("_f").alias("_day_total"))
    w_days = (Window.partitionBy(*by).orderBy("_day")
              .rowsBetween(Window.unboundedPreceding, -1))
    days = days.withColumn("_before", F.coalesce(F.sum("_day_total").over(w_days),
                                                 F.lit(0))).drop("_day_total")
    return (d.join(days, [*by, "_day"], "left")
            .withColumn(out, F.col("_before") + F.col("_local"))
            .select(*df.columns, out))
