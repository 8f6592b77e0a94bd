"""Audits of the append-only bronze tables: loads, repeats, corrections, lateness."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seastate.functions import epoch_micros, hours_between
from seastate.functions.time import MICROS_PER_HOUR
from seastate.operators.sequence import with_neighbour
from seastate.plans.silver import LATEST_OBSERVATIONS_SQL
from seastate.schemas import OBSERVATION_MEASURES, OBSERVATION_TEXT_MEASURES
from seastate.storage import cut_lineage


def load_audit(raw_obs: DataFrame, raw_fc: DataFrame) -> DataFrame:
    """Rows per table, source file and load, plus a total per table.

    Grouping sets compute both levels in one aggregation per table.
    """
    def per_table(df: DataFrame, name: str) -> DataFrame:
        g = (df.select(F.col("_source_file").alias("source_file"),
                       F.col("_loaded_at").alias("loaded_at"))
             .rollup("source_file", "loaded_at")
             .agg(F.grouping_id().alias("_g"), F.count(F.lit(1)).alias("rows"))
             .where(F.col("_g").isin(0, 3)))
        return g.select(F.lit(name).alias("table_name"), "source_file", "loaded_at", "rows")

    return per_table(raw_obs, "raw_buoy_observations").unionByName(
        per_table(raw_fc, "raw_marine_forecasts"))


def _versions(raw_obs: DataFrame) -> DataFrame:
    """Distinct measure tuples per (station, time) with how many bronze rows hold each.

    Grouping on the key plus all twenty measures is a hash aggregation whose
    map-side partial step already collapses exact reloads, which are most of
    the repetition in bronze, before anything is shuffled.
    """
    return (raw_obs.where(F.col("timestamp").isNotNull())
            .groupBy("station_id", "timestamp", *OBSERVATION_MEASURES)
            .agg(F.count(F.lit(1)).alias("_n")))


def duplicate_load_report(raw_obs: DataFrame) -> DataFrame:
    """Per station: rows, keys, keys loaded more than once, keys whose versions differ."""
    keys = (_versions(raw_obs).groupBy("station_id", "timestamp")
            .agg(F.sum("_n").alias("_rows"), F.count(F.lit(1)).alias("_versions")))
    return keys.groupBy("station_id").agg(
        F.sum("_rows").alias("rows"), F.count(F.lit(1)).alias("keys"),
        F.count(F.when(F.col("_rows") > 1, 1)).alias("repeated_keys"),
        F.count(F.when(F.col("_versions") > 1, 1)).alias("conflicting_keys"))


def observation_corrections(raw_obs: DataFrame) -> DataFrame:
    """Each (station, time) whose loaded versions disagree, and which measures changed.

    Works on the distinct versions of each key (a handful), not on every
    bronze copy. A numeric measure changed when its minimum and maximum
    differ or only some versions hold it; a text measure changed when its
    set of values, NULL included, has more than one element.
    """
    aggs = [F.sum("_n").alias("rows"), F.count(F.lit(1)).alias("versions")]
    for m in OBSERVATION_MEASURES:
        if m in OBSERVATION_TEXT_MEASURES:
            # A one-field struct keeps NULL as a value of its own in the set.
            aggs.append(F.size(F.collect_set(F.struct(F.col(m).alias("v")))).alias(f"_k_{m}"))
        else:
            aggs += [F.min(m).alias(f"_lo_{m}"), F.max(m).alias(f"_hi_{m}"),
                     F.count(m).alias(f"_n_{m}")]
    g = _versions(raw_obs).groupBy("station_id", "timestamp").agg(*aggs)

    def changed(m: str) -> F.Column:
        if m in OBSERVATION_TEXT_MEASURES:
            return F.col(f"_k_{m}") > 1
        n = F.col(f"_n_{m}")
        return ((F.col(f"_lo_{m}") != F.col(f"_hi_{m}"))
                | ((n > 0) & (n < F.col("versions"))))

    names = F.array_sort(F.filter(
        F.array(*[F.when(changed(m), F.lit(m)) for m in OBSERVATION_MEASURES]),
        lambda x: x.isNotNull()))
    return (g.where(F.col("versions") > 1)
            .select("station_id", "timestamp", "rows", "versions",
                    names.alias("changed_columns")))


# Load-delay buckets: label and lower bound in hours (inclusive).
DELAY_BUCKETS = (("lt_1h", None), ("1h_6h", 1), ("6h_24h", 6), ("1d_7d", 24), ("ge_7d", 168))


def late_arrival_report(raw_obs: DataFrame) -> DataFrame:
    """Rows per station and load-delay bucket, delay = load time - observation time."""
    delay = epoch_micros("_loaded_at") - epoch_micros("timestamp")
    bucket = F.lit(DELAY_BUCKETS[0][0])
    for label, lo in DELAY_BUCKETS[1:]:
        bucket = F.when(delay >= F.lit(lo * MICROS_PER_HOUR), F.lit(label)).otherwise(bucket)
    return (raw_obs.where(F.col("timestamp").isNotNull())
            .withColumn("bucket", bucket)
            .groupBy("station_id", "bucket").agg(F.count(F.lit(1)).alias("rows")))


def station_freshness(raw_obs: DataFrame, stations: DataFrame, as_of=None) -> DataFrame:
    """Latest observation and load per station as seen at ``as_of``.

    ``as_of`` defaults to the greatest load time in bronze, planned as a
    scalar subquery rather than collected to the driver.
    """
    if as_of is None:
        t = raw_obs.select(F.max("_loaded_at")).scalar()
    else:
        t = F.lit(as_of).cast("timestamp_ntz")
    seen = (raw_obs.where(F.col("_loaded_at") <= t)
            .groupBy("station_id")
            .agg(F.max("timestamp").alias("last_observation"),
                 F.max("_loaded_at").alias("last_load")))
    ids = stations.select("station_id").unionByName(seen.select("station_id")).distinct()
    return (ids.join(seen, "station_id", "left")
            .select("station_id", "last_observation", "last_load",
                    hours_between("last_observation", t).alias("hours_stale")))


def sensor_null_rates(silver_obs: DataFrame) -> DataFrame:
    """Share of NULLs per station and measure in silver observations.

    One aggregation counts every measure's NULLs at once; ``stack`` then
    turns the wide row into one row per measure.
    """
    wide = silver_obs.groupBy("station_id").agg(
        F.count(F.lit(1)).alias("rows"),
        *[F.count(F.when(F.col(m).isNull(), 1)).alias(m) for m in OBSERVATION_MEASURES])
    pairs = ", ".join(f"'{m}', `{m}`" for m in OBSERVATION_MEASURES)
    long = wide.selectExpr("station_id", "rows",
                           f"stack({len(OBSERVATION_MEASURES)}, {pairs}) AS (measure, null_rows)")
    return long.select("station_id", "measure", "rows", "null_rows",
                       (F.col("null_rows") / F.col("rows")).alias("null_fraction"))


def observation_gaps(silver_obs: DataFrame, max_gap_minutes: int = 120) -> DataFrame:
    """Stretches longer than ``max_gap_minutes`` between consecutive observations.

    The neighbour lookup reads its rows twice (rows and day summary), so the
    narrow rows are stored once rather than rebuilding silver twice.
    """
    rows = cut_lineage(silver_obs.where(F.col("timestamp").isNotNull())
                       .select("station_id", "timestamp"))
    rows = with_neighbour(rows, ["station_id"], "timestamp", [], "previous", "_p")
    gap = epoch_micros("timestamp") - epoch_micros("_ptimestamp")
    return (rows.where(gap > F.lit(max_gap_minutes * 60 * 1_000_000))
            .select("station_id", F.col("_ptimestamp").alias("gap_start"),
                    F.col("timestamp").alias("gap_end"),
                    F.floor(gap / F.lit(60 * 1_000_000)).alias("gap_minutes")))


LOAD_AUDIT_SQL = """
SELECT table_name, source_file, loaded_at, rows FROM (
  SELECT 'raw_buoy_observations' AS table_name, _source_file AS source_file,
    _loaded_at AS loaded_at, count(*) AS rows, grouping(_source_file, _loaded_at) AS g
  FROM raw_buoy_observations GROUP BY ROLLUP (_source_file, _loaded_at)
  UNION ALL
  SELECT 'raw_marine_forecasts', _source_file, _loaded_at, count(*),
    grouping(_source_file, _loaded_at)
  FROM raw_marine_forecasts GROUP BY ROLLUP (_source_file, _loaded_at)) r
WHERE g IN (0, 3)
"""

_DIFFER = " OR ".join(f"{m} IS DISTINCT FROM first_{m}" for m in OBSERVATION_MEASURES)

DUPLICATE_LOAD_REPORT_SQL = """
WITH keys AS (
  SELECT station_id, "timestamp", count(*) AS n,
    count(DISTINCT (""" + ", ".join(f"coalesce(CAST({m} AS VARCHAR), '<null>')"
                                      for m in OBSERVATION_MEASURES) + """)) AS versions
  FROM raw_buoy_observations WHERE "timestamp" IS NOT NULL GROUP BY 1, 2)
SELECT station_id, sum(n) AS rows, count(*) AS keys,
  count(*) FILTER (WHERE n > 1) AS repeated_keys,
  count(*) FILTER (WHERE versions > 1) AS conflicting_keys
FROM keys GROUP BY station_id
"""

OBSERVATION_CORRECTIONS_SQL = """
WITH g AS (
  SELECT station_id, "timestamp", count(*) AS rows,
    count(DISTINCT (""" + ", ".join(f"coalesce(CAST({m} AS VARCHAR), '<null>')"
                                      for m in OBSERVATION_MEASURES) + """)) AS versions,
    """ + ",\n    ".join(
    f"count(DISTINCT coalesce(CAST({m} AS VARCHAR), '<null>')) AS n_{m}"
    for m in OBSERVATION_MEASURES) + """
  FROM raw_buoy_observations WHERE "timestamp" IS NOT NULL GROUP BY 1, 2)
SELECT station_id, "timestamp", rows, versions,
  list_sort(list_filter([""" + ", ".join(
    f"CASE WHEN n_{m} > 1 THEN '{m}' END" for m in OBSERVATION_MEASURES) + """],
    lambda x: x IS NOT NULL)) AS changed_columns
FROM g WHERE versions > 1
"""

LATE_ARRIVAL_REPORT_SQL = """
SELECT station_id, bucket, count(*) AS rows FROM (
  SELECT station_id, CASE
      WHEN _loaded_at - "timestamp" >= INTERVAL 168 HOUR THEN 'ge_7d'
      WHEN _loaded_at - "timestamp" >= INTERVAL 24 HOUR THEN '1d_7d'
      WHEN _loaded_at - "timestamp" >= INTERVAL 6 HOUR THEN '6h_24h'
      WHEN _loaded_at - "timestamp" >= INTERVAL 1 HOUR THEN '1h_6h'
      ELSE 'lt_1h' END AS bucket
  FROM raw_buoy_observations WHERE "timestamp" IS NOT NULL) b
GROUP BY 1, 2
"""

STATION_FRESHNESS_SQL = """
WITH t AS (SELECT max(_loaded_at) AS T FROM raw_buoy_observations),
seen AS (
  SELECT station_id, max("timestamp") AS last_observation, max(_loaded_at) AS last_load
  FROM raw_buoy_observations, t WHERE _loaded_at <= t.T GROUP BY station_id),
ids AS (SELECT station_id FROM stations UNION SELECT station_id FROM seen)
SELECT ids.station_id, last_observation, last_load,
  CAST(floor(epoch_us(t.T - last_observation) / 3600000000) AS BIGINT) AS hours_stale
FROM ids LEFT JOIN seen USING (station_id), t
"""

SENSOR_NULL_RATES_SQL = f"WITH latest_observations AS ({LATEST_OBSERVATIONS_SQL})\n" + \
    " UNION ALL ".join(
        f"SELECT station_id, '{m}' AS measure, count(*) AS rows, "
        f"count(*) FILTER (WHERE {m} IS NULL) AS null_rows, "
        f"count(*) FILTER (WHERE {m} IS NULL) / count(*) AS null_fraction "
        f"FROM latest_observations GROUP BY station_id" for m in OBSERVATION_MEASURES)

OBSERVATION_GAPS_SQL = f"WITH latest_observations AS ({LATEST_OBSERVATIONS_SQL})\n" + """
SELECT station_id, prev AS gap_start, "timestamp" AS gap_end,
  CAST(floor(epoch_us("timestamp" - prev) / 60000000) AS BIGINT) AS gap_minutes
FROM (SELECT station_id, "timestamp",
        lag("timestamp") OVER (PARTITION BY station_id ORDER BY "timestamp") AS prev
      FROM latest_observations WHERE "timestamp" IS NOT NULL) s
WHERE "timestamp" - prev > INTERVAL 120 MINUTE
"""


HOURLY_LOAD_STATS_SQL = """
SELECT station_id, date_trunc('hour', "timestamp") AS hour, count(*) AS rows_loaded,
  count(DISTINCT "timestamp") AS distinct_times, max(_loaded_at) AS last_loaded_at
FROM raw_buoy_observations WHERE "timestamp" IS NOT NULL GROUP BY 1, 2
"""
