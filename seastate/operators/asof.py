"""As-of lookup: for each event, the latest series row at or before it.

Spark has no as-of join, and the obvious composition -- one window over a
whole station's history -- puts a station's entire series in one task. A
station can hold a large share of all rows, so the lookup runs in two
levels, both partitioned finer than the ``by`` key:

1. Same-bucket match: events join series rows of their own (key, day) and
   keep the latest row at or before the event. Each task sees one day of one
   station.
2. Carry-in: for events with no earlier row that day, the last row of the
   most recent earlier day. That is found on a one-row-per-(key, day)
   summary, whose size grows with the time span, not with the row count.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def asof_latest(events: DataFrame, series: DataFrame, by: Sequence[str], event_time: str,
                series_time: str, values: Sequence[str]) -> DataFrame:
    """Attach to each distinct event the ``values`` of the latest series row of
    the same ``by`` key whose ``series_time`` is at or before ``event_time``.

    ``events`` must be distinct on ``(*by, event_time)``. Events without any
    earlier series row get NULL values. Series rows should already exclude
    the rows that must not count (for example NULL measures).
    """
    by = list(by)
    ev = events.select(*by, event_time).withColumn("_day", F.col(event_time).cast("date"))
    s = series.select(*by, F.col(series_time).alias("_t"), *values).withColumn(
        "_day", F.col("_t").cast("date"))
    packed = F.struct(F.col("_t"), *[F.col(v) for v in values])

    # Level 1: latest row of the event's own day at or before the event.
    same_day = (ev.join(s, [*by, "_day"])
                .where(F.col("_t") <= F.col(event_time))
                .groupBy(*by, event_time)
                .agg(F.max_by(packed, F.col("_t")).alias("_hit")))

    # Level 2: last row of each (key, day), carried to later event days.
    day_last = (s.groupBy(*by, "_day")
                .agg(F.max_by(packed, F.col("_t")).alias("_last")))
    event_days = ev.select(*by, "_day").distinct().withColumn(
        "_last", F.lit(None).cast(day_last.schema["_last"].dataType))
    # Event days sort before a summary of the same day, so the carried row
    # always comes from a strictly earlier day.
    timeline = (day_last.withColumn("_is_event", F.lit(0))
                .unionByName(event_days.withColumn("_is_event", F.lit(-1))))
    w = (Window.partitionBy(*by).orderBy("_day", "_is_event")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    carried = (timeline.withColumn("_carry", F.last("_last", ignorenulls=True).over(w))
               .where(F.col("_is_event") == -1)
               .select(*by, "_day", "_carry"))

    out = (ev.join(same_day, [*by, event_time], "left")
           .join(carried, [*by, "_day"], "left")
           .withColumn("_pick", F.coalesce("_hit", "_carry")))
    return out.select(*by, event_time, *[F.col("_pick")[v].alias(v) for v in values])
