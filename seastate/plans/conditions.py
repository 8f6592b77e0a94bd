"""Sea-state analytics over the conditions mart."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from seastate.functions import (
    COMPASS_POINTS, DEFAULT_LOCAL_ZONE, epoch_micros, hour_floor, hours_between,
    month_start, utc_to_local,
)
from seastate.functions.time import MICROS_PER_HOUR
from seastate.operators.sequence import running_count, with_neighbour
from seastate.operators.stats import exact_mean
from seastate.plans.marts import SURF_CONDITIONS_SQL
from seastate.schemas import STEEPNESS_CLASSES
from seastate.storage import cut_lineage


def _timed(conditions: DataFrame) -> DataFrame:
    return conditions.where(F.col("timestamp").isNotNull())


def _with_height(conditions: DataFrame) -> DataFrame:
    return conditions.where(F.col("timestamp").isNotNull()
                            & F.col("wave_height_m").isNotNull())


def daily_conditions(conditions: DataFrame, zone: str = DEFAULT_LOCAL_ZONE) -> DataFrame:
    """Per station and local calendar day in ``zone``: counts, wave, wind and water."""
    return (_timed(conditions)
            .withColumn("local_date", utc_to_local("timestamp", zone).cast("date"))
            .groupBy("station_id", "local_date")
            .agg(F.count(F.lit(1)).alias("observations"),
                 F.max("wave_height_m").alias("max_wave_height_m"),
                 exact_mean(F.col("wave_height_m")).alias("mean_wave_height_m"),
                 F.max("wind_speed_ms").alias("max_wind_speed_ms"),
                 exact_mean(F.col("water_temp_c")).alias("mean_water_temp_c")))


def daily_conditions_station_zone(conditions: DataFrame, stations: DataFrame,
                                  fallback_zone: str = "UTC") -> DataFrame:
    """Daily sea state on each station's own local calendar day.

    The zone comes from the station registry (``fallback_zone`` when it is
    missing or the station is unregistered); conversion takes the zone as a
    column, so one pass serves stations in any number of zones.
    """
    zones = stations.select("station_id", "time_zone")
    rows = (_timed(conditions).join(zones, "station_id", "left")
            .withColumn("time_zone", F.coalesce(F.col("time_zone"), F.lit(fallback_zone))))
    return (rows.withColumn("local_date",
                            utc_to_local("timestamp", F.col("time_zone")).cast("date"))
            .groupBy("station_id", "time_zone", "local_date")
            .agg(F.count(F.lit(1)).alias("observations"),
                 F.max("wave_height_m").alias("max_wave_height_m"),
                 exact_mean(F.col("wave_height_m")).alias("mean_wave_height_m"),
                 F.max("wind_speed_ms").alias("max_wind_speed_ms"),
                 exact_mean(F.col("water_temp_c")).alias("mean_water_temp_c")))


# A surfable swell band: about 3 to 10 feet of swell at a period of 10 s or more.
SWELL_WINDOW_MIN_HEIGHT_M = 0.9
SWELL_WINDOW_MAX_HEIGHT_M = 3.0
SWELL_WINDOW_MIN_PERIOD_S = 10.0


def swell_window_hours(conditions: DataFrame,
                       min_height_m: float = SWELL_WINDOW_MIN_HEIGHT_M,
                       max_height_m: float = SWELL_WINDOW_MAX_HEIGHT_M,
                       min_period_s: float = SWELL_WINDOW_MIN_PERIOD_S) -> DataFrame:
    """Per station and UTC day: hours with swell reported, and hours inside the band.

    An hour is observed when some observation in it reports both swell height
    and period, and is a window hour when every such observation has a height
    in ``[min_height_m, max_height_m]`` and a period of at least
    ``min_period_s``. The test uses the hour's lowest and highest values, so
    it is exact (no mean whose last bits depend on summation order decides a
    threshold). Two map-side-combined aggregations: station-hour extremes,
    then counts per station-day; a busy station spreads over its hours.
    """
    return (_swell_hours(conditions, min_height_m, max_height_m, min_period_s)
            .groupBy("station_id", "date")
            .agg(F.count(F.lit(1)).alias("observed_hours"),
                 F.count_if(F.col("in_band")).cast("long").alias("window_hours")))


def _swell_hours(conditions: DataFrame, min_height_m: float, max_height_m: float,
                 min_period_s: float) -> DataFrame:
    """Observed station-hours with their UTC ``date`` and whether they are in the band."""
    reported = _timed(conditions).where(F.col("swell_height_m").isNotNull()
                                        & F.col("swell_period_s").isNotNull())
    hours = (reported.withColumn("hour", hour_floor("timestamp"))
             .groupBy("station_id", "hour")
             .agg(F.min("swell_height_m").alias("_lo"), F.max("swell_height_m").alias("_hi"),
                  F.min("swell_period_s").alias("_period")))
    in_band = ((F.col("_lo") >= F.lit(min_height_m)) & (F.col("_hi") <= F.lit(max_height_m))
               & (F.col("_period") >= F.lit(min_period_s)))
    return hours.select("station_id", F.col("hour").cast("date").alias("date"), "hour",
                        in_band.alias("in_band"))


def longest_swell_window(conditions: DataFrame,
                         min_height_m: float = SWELL_WINDOW_MIN_HEIGHT_M,
                         max_height_m: float = SWELL_WINDOW_MAX_HEIGHT_M,
                         min_period_s: float = SWELL_WINDOW_MIN_PERIOD_S) -> DataFrame:
    """Per station and UTC day: the longest unbroken run of window hours and
    the UTC hour it starts (the earliest such run; NULL when there is none).

    Window hours are those of ``swell_window_hours``; an hour without swell
    reports breaks a run, and runs are cut at midnight UTC. Consecutive
    window hours share ``hour of day - rank among the day's window hours``
    (gaps and islands), ranked in windows over one station-day, which hold
    at most 24 rows whatever a station's share of the data.
    """
    hours = _swell_hours(conditions, min_height_m, max_height_m, min_period_s)
    rank = F.row_number().over(Window.partitionBy("station_id", "date", "in_band")
                               .orderBy("hour"))
    island = F.when(F.col("in_band"), F.hour("hour") - rank)
    runs = (hours.withColumn("_island", island)
            .groupBy("station_id", "date", "_island")
            .agg(F.count_if(F.col("in_band")).alias("_len"), F.min("hour").alias("_start")))
    longest = F.max("_len")
    return (runs.groupBy("station_id", "date")
            .agg(longest.cast("long").alias("longest_window_hours"),
                 F.min_by("_start", F.struct((-F.col("_len")).alias("l"),
                                             F.col("_start").alias("s"))).alias("_first"))
            .select("station_id", "date", "longest_window_hours",
                    F.when(F.col("longest_window_hours") > 0, F.col("_first"))
                    .alias("window_start")))


def swell_window_local_day(conditions: DataFrame, stations: DataFrame) -> DataFrame:
    """Window hours and their unbroken runs on each station's local calendar day.

    Hours are those of ``swell_window_hours`` and belong to the local date on
    which they start (UTC for stations without a zone). An hour without reports
    ends a run, and so does local midnight. Of equally long runs the first
    counts. Runs are numbered within one station-day, at most 25 rows.
    """
    zone = F.coalesce(F.col("time_zone"), F.lit("UTC"))
    hours = (_swell_hours(conditions, SWELL_WINDOW_MIN_HEIGHT_M, SWELL_WINDOW_MAX_HEIGHT_M,
                          SWELL_WINDOW_MIN_PERIOD_S)
             .join(stations.select("station_id", "time_zone"), "station_id", "left")
             .withColumn("_local", utc_to_local("hour", zone))
             .withColumn("local_date", F.col("_local").cast("date")))
    rank = F.row_number().over(Window.partitionBy("station_id", "local_date", "in_band").orderBy("hour"))
    run = F.when(F.col("in_band"), epoch_micros("hour") / MICROS_PER_HOUR - rank)
    runs = (hours.withColumn("_run", run).groupBy("station_id", "local_date", "_run")
            .agg(F.count(F.lit(1)).alias("_hours"), F.min(F.struct("hour", "_local")).alias("_start")))
    in_run = lambda value: F.when(F.col("_run").isNotNull(), value)
    longest = F.min(in_run(F.struct((-F.col("_hours")).alias("n"), F.col("_start"))))
    return (runs.groupBy("station_id", "local_date")
            .agg(F.sum("_hours").alias("reported_hours"),
                 F.coalesce(F.sum(in_run(F.col("_hours"))), F.lit(0)).alias("window_hours"),
                 F.count("_run").alias("runs"), longest.alias("_longest"))
            .select("station_id", "local_date", "reported_hours", "window_hours", "runs",
                    F.coalesce(-F.col("_longest.n"), F.lit(0)).alias("longest_run_hours"),
                    F.col("_longest._start._local").alias("longest_run_start_local")))


def hourly_conditions(conditions: DataFrame) -> DataFrame:
    """Per station and UTC hour: counts, mean wave and swell height, peak wind."""
    return (_timed(conditions).withColumn("hour", hour_floor("timestamp"))
            .groupBy("station_id", "hour")
            .agg(F.count(F.lit(1)).alias("observations"),
                 exact_mean(F.col("wave_height_m")).alias("mean_wave_height_m"),
                 exact_mean(F.col("swell_height_m")).alias("mean_swell_height_m"),
                 F.max("wind_speed_ms").alias("max_wind_speed_ms")))


def monthly_climatology(conditions: DataFrame) -> DataFrame:
    """Wave-height climatology per station and calendar month, years combined."""
    return (_with_height(conditions).withColumn("month", F.month("timestamp"))
            .groupBy("station_id", "month")
            .agg(F.count(F.lit(1)).alias("observations"),
                 exact_mean(F.col("wave_height_m")).alias("mean_m"),
                 F.stddev_samp("wave_height_m").alias("stddev_m"),
                 F.max("wave_height_m").alias("max_m")))


def _count_when(cond) -> F.Column:
    return F.count(F.when(cond, F.lit(1)))


def swell_direction_histogram(conditions: DataFrame) -> DataFrame:
    """Per station, observations from each of the sixteen compass points.

    A single conditional aggregation (one pass, map-side combined) rather
    than a pivot, so the ``other`` and ``missing`` columns come for free.
    """
    d = F.col("swell_direction_compass")
    counts = [_count_when(d == F.lit(p)).alias(p.lower()) for p in COMPASS_POINTS]
    return conditions.groupBy("station_id").agg(
        *counts,
        _count_when(d.isNotNull() & ~d.isin(*COMPASS_POINTS)).alias("other"),
        _count_when(d.isNull()).alias("missing"))


def steepness_mix_by_month(conditions: DataFrame) -> DataFrame:
    """Per station and UTC month, observations in each steepness class."""
    s = F.col("steepness")
    classes = ("SWELL", "AVERAGE", "STEEP", "VERY_STEEP")
    return (_timed(conditions).withColumn("month", month_start("timestamp"))
            .groupBy("station_id", "month")
            .agg(*[_count_when(s == F.lit(c)).alias(c.lower()) for c in classes],
                 _count_when(s.isNotNull() & ~s.isin(*STEEPNESS_CLASSES)).alias("other"),
                 _count_when(s.isNull()).alias("missing")))


def rolling_wave_height_24h(conditions: DataFrame) -> DataFrame:
    """Trailing 24-hour mean wave height at every observation.

    The window is by time, (t - 24 h, t]. Every height enters a running sum at
    its own time and leaves it 24 hours later, so each row costs the same
    however many readings its window holds. Sums are decimal: what left leaves
    nothing behind. They run per (station, UTC day), into which the readings of
    the day before are copied, so no task sorts a station's whole history.
    """
    h = F.col("wave_height_m")
    day = F.col("timestamp").cast("date")

    def event(home, hours: int, sign: int, own: bool):
        return F.struct(home.alias("_home"), (F.col("_t") + hours * MICROS_PER_HOUR).alias("_at"),
                        F.lit(sign).alias("_sign"), F.lit(own).alias("_own"))

    # At equal times readings leave first: the window excludes its start.
    w = Window.partitionBy("station_id", "_home").orderBy("_at", "_sign")
    return (_timed(conditions).select("station_id", "timestamp", "wave_height_m")
            .withColumn("_t", epoch_micros("timestamp"))
            .select("*", F.inline(F.array(event(day, 0, 1, True), event(F.date_add(day, 1), 0, 1, False),
                                          event(F.date_add(day, 1), 24, -1, False))))
            .where(F.col("_own") | h.isNotNull())
            .withColumn("rolling_count", F.sum(F.when(h.isNotNull(), F.col("_sign")).otherwise(0)).over(w))
            .withColumn("_sum", F.sum(F.when(F.col("_sign") > 0, h.cast("decimal(38,15)"))
                                      .otherwise(-h.cast("decimal(38,15)"))).over(w))
            .where("_own")
            .select("station_id", "timestamp", "wave_height_m", "rolling_count",
                    F.when(F.col("rolling_count") > 0,
                           F.col("_sum").cast("double") / F.col("rolling_count"))
                    .alias("rolling_mean_24h_m")))


def big_wave_events(conditions: DataFrame, threshold_m: float = 4.0,
                    max_gap_minutes: int = 90) -> DataFrame:
    """Maximal runs of consecutive observations at or above ``threshold_m``.

    A run breaks at a lower reading or a gap over ``max_gap_minutes``. Each
    row learns its predecessor and a running run number through per-day
    windows plus a per-day summary, so no task holds a whole station.

    Both steps read their input twice (rows and day summary), so the narrow
    rows, and then the rows at or above the threshold, are stored once in
    the checkpoint folder instead of rebuilding silver from bronze four times.
    """
    rows = _with_height(conditions).select("station_id", "timestamp", "wave_height_m")
    rows = cut_lineage(rows.withColumn("_big", F.col("wave_height_m") >= F.lit(threshold_m)))
    rows = with_neighbour(rows, ["station_id"], "timestamp", ["_big"], "previous", "_p")
    gap_ok = (epoch_micros("timestamp") - epoch_micros("_ptimestamp")
              <= F.lit(max_gap_minutes * 60 * 1_000_000))
    starts = F.col("_big") & ~(F.coalesce(F.col("_p_big"), F.lit(False)) & gap_ok)
    big = cut_lineage(rows.where("_big").withColumn("_start", starts)
                      .select("station_id", "timestamp", "wave_height_m", "_start"))
    numbered = running_count(big, ["station_id"], "timestamp", "_start", "_event")
    return (numbered.groupBy("station_id", "_event")
            .agg(F.min("timestamp").alias("event_start"),
                 F.max("timestamp").alias("event_end"),
                 F.count(F.lit(1)).alias("observations"),
                 F.max("wave_height_m").alias("peak_wave_height_m"))
            .drop("_event"))


def top_wave_days(conditions: DataFrame, days: int = 3) -> DataFrame:
    """The ``days`` UTC days with the highest wave height at each station.

    The daily maxima are small (one row per station-day); the top-k window
    on them plans with a partial ``WindowGroupLimit`` before its shuffle.
    """
    daily = (_with_height(conditions).withColumn("day", F.col("timestamp").cast("date"))
             .groupBy("station_id", "day")
             .agg(F.max("wave_height_m").alias("max_wave_height_m")))
    w = Window.partitionBy("station_id").orderBy(F.col("max_wave_height_m").desc(), "day")
    return (daily.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= days)
            .select("station_id", "rank", "day", "max_wave_height_m"))


def conditions_rollup(conditions: DataFrame, stations: DataFrame) -> DataFrame:
    """Counts and mean wave height per (zone, station), per zone and overall."""
    zones = stations.select("station_id", "time_zone")
    rows = (conditions.where(F.col("wave_height_m").isNotNull())
            .select("station_id", "wave_height_m")
            .join(zones, "station_id", "left")
            .withColumn("zone", F.coalesce(F.col("time_zone"), F.lit("unknown"))))
    g = (rows.rollup("zone", "station_id")
         .agg(F.grouping_id().alias("_g"), F.count(F.lit(1)).alias("observations"),
              exact_mean(F.col("wave_height_m")).alias("mean_wave_height_m")))
    level = (F.when(F.col("_g") == 0, "station").when(F.col("_g") == 1, "zone")
             .otherwise("all"))
    return g.select(level.alias("level"), "zone", "station_id", "observations",
                    "mean_wave_height_m")


def station_wave_rank(conditions: DataFrame) -> DataFrame:
    """Dense rank of stations by mean wave height within each UTC month."""
    monthly = (_with_height(conditions).withColumn("month", month_start("timestamp"))
               .groupBy("month", "station_id")
               .agg(exact_mean(F.col("wave_height_m")).alias("mean_wave_height_m")))
    w = Window.partitionBy("month").orderBy(F.col("mean_wave_height_m").desc())
    return monthly.withColumn("rank", F.dense_rank().over(w))


def wave_height_percentiles(conditions: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate 10th, 50th and 90th percentile of wave height per station."""
    g = (conditions.where(F.col("wave_height_m").isNotNull()).groupBy("station_id")
         .agg(F.count(F.lit(1)).alias("observations"),
              F.percentile_approx("wave_height_m", [0.1, 0.5, 0.9], accuracy).alias("_q")))
    return g.select("station_id", "observations", F.col("_q")[0].alias("p10_m"),
                    F.col("_q")[1].alias("p50_m"), F.col("_q")[2].alias("p90_m"))


def wave_height_anomalies(conditions: DataFrame, z_limit: float = 3.0) -> DataFrame:
    """Observations more than ``z_limit`` standard deviations from their
    station's mean for that UTC month."""
    rows = _with_height(conditions).withColumn("_month", month_start("timestamp"))
    stats = (rows.groupBy("station_id", "_month")
             .agg(exact_mean(F.col("wave_height_m")).alias("_mean"),
                  F.stddev_samp("wave_height_m").alias("_sd")))
    z = (F.col("wave_height_m") - F.col("_mean")) / F.col("_sd")
    return (rows.join(stats.where(F.col("_sd") > 0), ["station_id", "_month"])
            .withColumn("z_score", z).where(F.abs(F.col("z_score")) > z_limit)
            .select("station_id", "timestamp", "wave_height_m", "z_score"))


def hourly_series_filled(hourly: DataFrame) -> DataFrame:
    """Gap-free hourly wave-height series, missing hours linearly interpolated.

    Each known hour learns the next known hour of its station, then expands
    into itself plus the missing hours up to that next one, so every segment
    is produced independently and in parallel. The known hours (one row per
    station-hour) are stored once, as the neighbour lookup reads them twice.
    """
    known = cut_lineage(hourly.where(F.col("mean_wave_height_m").isNotNull())
                        .select("station_id", "hour", F.col("mean_wave_height_m").alias("_v")))
    known = with_neighbour(known, ["station_id"], "hour", ["_v"], "next", "_n")
    span = F.coalesce(hours_between("hour", "_nhour"), F.lit(1))
    steps = known.withColumn("_span", span).withColumn(
        "_k", F.explode(F.sequence(F.lit(0), F.col("_span") - 1)))
    value = F.when(F.col("_k") == 0, F.col("_v")).otherwise(
        F.col("_v") + (F.col("_n_v") - F.col("_v")) * F.col("_k") / F.col("_span"))
    return steps.select("station_id",
                        F.timestamp_add("HOUR", F.col("_k"), F.col("hour")).alias("hour"),
                        value.alias("wave_height_m"), (F.col("_k") > 0).alias("filled"))


def distinct_observation_hours(raw_obs: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Exact rows and a HyperLogLog estimate of distinct UTC hours per station."""
    return (raw_obs.where(F.col("timestamp").isNotNull()).groupBy("station_id")
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.approx_count_distinct(hour_floor("timestamp"), rsd).alias("approx_hours")))


# --- The same results in SQL over the tables registered under their names. ---

_SC = f"WITH surf_conditions AS ({SURF_CONDITIONS_SQL})\n"

DAILY_CONDITIONS_SQL = _SC + """
SELECT station_id,
  CAST(("timestamp" AT TIME ZONE 'UTC') AT TIME ZONE 'America/Los_Angeles' AS DATE)
    AS local_date,
  count(*) AS observations, max(wave_height_m) AS max_wave_height_m,
  avg(wave_height_m) AS mean_wave_height_m, max(wind_speed_ms) AS max_wind_speed_ms,
  avg(water_temp_c) AS mean_water_temp_c
FROM surf_conditions WHERE "timestamp" IS NOT NULL GROUP BY 1, 2
"""

DAILY_CONDITIONS_STATION_ZONE_SQL = _SC + """
SELECT c.station_id, coalesce(s.time_zone, 'UTC') AS time_zone,
  CAST(timezone(coalesce(s.time_zone, 'UTC'), timezone('UTC', c."timestamp")) AS DATE)
    AS local_date,
  count(*) AS observations, max(wave_height_m) AS max_wave_height_m,
  avg(wave_height_m) AS mean_wave_height_m, max(wind_speed_ms) AS max_wind_speed_ms,
  avg(water_temp_c) AS mean_water_temp_c
FROM surf_conditions c LEFT JOIN stations s ON s.station_id = c.station_id
WHERE c."timestamp" IS NOT NULL GROUP BY 1, 2, 3
"""

HOURLY_CONDITIONS_SQL = _SC + """
SELECT station_id, date_trunc('hour', "timestamp") AS hour, count(*) AS observations,
  avg(wave_height_m) AS mean_wave_height_m, avg(swell_height_m) AS mean_swell_height_m,
  max(wind_speed_ms) AS max_wind_speed_ms
FROM surf_conditions WHERE "timestamp" IS NOT NULL GROUP BY 1, 2
"""

MONTHLY_CLIMATOLOGY_SQL = _SC + """
SELECT station_id, CAST(month("timestamp") AS INTEGER) AS month, count(*) AS observations,
  avg(wave_height_m) AS mean_m, stddev_samp(wave_height_m) AS stddev_m,
  max(wave_height_m) AS max_m
FROM surf_conditions WHERE "timestamp" IS NOT NULL AND wave_height_m IS NOT NULL
GROUP BY 1, 2
"""

SWELL_DIRECTION_HISTOGRAM_SQL = _SC + "SELECT station_id, " + ", ".join(
    f"count(*) FILTER (WHERE swell_direction_compass = '{p}') AS {p.lower()}"
    for p in COMPASS_POINTS) + """,
  count(*) FILTER (WHERE swell_direction_compass IS NOT NULL AND swell_direction_compass
    NOT IN (""" + ", ".join(f"'{p}'" for p in COMPASS_POINTS) + """)) AS other,
  count(*) FILTER (WHERE swell_direction_compass IS NULL) AS missing
FROM surf_conditions GROUP BY station_id
"""

STEEPNESS_MIX_BY_MONTH_SQL = _SC + """
SELECT station_id, CAST(date_trunc('month', "timestamp") AS DATE) AS month,
  count(*) FILTER (WHERE steepness = 'SWELL') AS swell,
  count(*) FILTER (WHERE steepness = 'AVERAGE') AS average,
  count(*) FILTER (WHERE steepness = 'STEEP') AS steep,
  count(*) FILTER (WHERE steepness = 'VERY_STEEP') AS very_steep,
  count(*) FILTER (WHERE steepness IS NOT NULL
    AND steepness NOT IN ('SWELL', 'AVERAGE', 'STEEP', 'VERY_STEEP')) AS other,
  count(*) FILTER (WHERE steepness IS NULL) AS missing
FROM surf_conditions WHERE "timestamp" IS NOT NULL GROUP BY 1, 2
"""

ROLLING_WAVE_HEIGHT_24H_SQL = _SC + """
SELECT station_id, "timestamp", wave_height_m,
  count(wave_height_m) OVER w AS rolling_count,
  avg(wave_height_m) OVER w AS rolling_mean_24h_m
FROM surf_conditions WHERE "timestamp" IS NOT NULL
WINDOW w AS (PARTITION BY station_id ORDER BY "timestamp"
  RANGE BETWEEN INTERVAL '86399999999 microseconds' PRECEDING AND CURRENT ROW)
"""

BIG_WAVE_EVENTS_SQL = _SC + """,
seq AS (
  SELECT station_id, "timestamp", wave_height_m, wave_height_m >= 4.0 AS big,
    lag(wave_height_m >= 4.0) OVER w AS prev_big, lag("timestamp") OVER w AS prev_t
  FROM surf_conditions WHERE "timestamp" IS NOT NULL AND wave_height_m IS NOT NULL
  WINDOW w AS (PARTITION BY station_id ORDER BY "timestamp")),
runs AS (
  SELECT *, sum(CASE WHEN NOT coalesce(prev_big AND "timestamp" - prev_t
                      <= INTERVAL 90 MINUTE, false) THEN 1 ELSE 0 END)
    OVER (PARTITION BY station_id ORDER BY "timestamp") AS run_id
  FROM seq WHERE big)
SELECT station_id, min("timestamp") AS event_start, max("timestamp") AS event_end,
  count(*) AS observations, max(wave_height_m) AS peak_wave_height_m
FROM runs GROUP BY station_id, run_id
"""

TOP_WAVE_DAYS_SQL = _SC + """
SELECT station_id, CAST(rank AS INTEGER) AS rank, day, max_wave_height_m FROM (
  SELECT station_id, day, max_wave_height_m,
    row_number() OVER (PARTITION BY station_id ORDER BY max_wave_height_m DESC, day) AS rank
  FROM (SELECT station_id, CAST("timestamp" AS DATE) AS day,
          max(wave_height_m) AS max_wave_height_m
        FROM surf_conditions WHERE "timestamp" IS NOT NULL AND wave_height_m IS NOT NULL
        GROUP BY 1, 2) d) r
WHERE rank <= 3
"""

CONDITIONS_ROLLUP_SQL = _SC + """
SELECT CASE grouping(zone, station_id) WHEN 0 THEN 'station' WHEN 1 THEN 'zone'
         ELSE 'all' END AS level,
  zone, station_id, count(*) AS observations, avg(wave_height_m) AS mean_wave_height_m
FROM (SELECT c.station_id, c.wave_height_m, coalesce(s.time_zone, 'unknown') AS zone
      FROM surf_conditions c LEFT JOIN stations s ON s.station_id = c.station_id
      WHERE c.wave_height_m IS NOT NULL) r
GROUP BY ROLLUP (zone, station_id)
"""

STATION_WAVE_RANK_SQL = _SC + """
SELECT month, station_id, mean_wave_height_m,
  CAST(dense_rank() OVER (PARTITION BY month ORDER BY mean_wave_height_m DESC) AS INTEGER)
    AS rank
FROM (SELECT CAST(date_trunc('month', "timestamp") AS DATE) AS month, station_id,
        avg(wave_height_m) AS mean_wave_height_m
      FROM surf_conditions WHERE "timestamp" IS NOT NULL AND wave_height_m IS NOT NULL
      GROUP BY 1, 2) m
"""

WAVE_HEIGHT_ANOMALIES_SQL = _SC + """
SELECT station_id, "timestamp", wave_height_m, z_score FROM (
  SELECT station_id, "timestamp", wave_height_m,
    (wave_height_m - avg(wave_height_m) OVER w) / stddev_samp(wave_height_m) OVER w AS z_score,
    stddev_samp(wave_height_m) OVER w AS sd
  FROM surf_conditions WHERE "timestamp" IS NOT NULL AND wave_height_m IS NOT NULL
  WINDOW w AS (PARTITION BY station_id, date_trunc('month', "timestamp"))) z
WHERE sd > 0 AND abs(z_score) > 3
"""

HOURLY_SERIES_FILLED_SQL = f"WITH hourly AS ({HOURLY_CONDITIONS_SQL}),\n" + """
known AS (
  SELECT station_id, hour, mean_wave_height_m AS v,
    lead(hour) OVER (PARTITION BY station_id ORDER BY hour) AS next_hour,
    lead(mean_wave_height_m) OVER (PARTITION BY station_id ORDER BY hour) AS next_v
  FROM hourly WHERE mean_wave_height_m IS NOT NULL),
steps AS (
  SELECT station_id, hour, v, next_v,
    coalesce(CAST(date_diff('hour', hour, next_hour) AS BIGINT), 1) AS span,
    unnest(range(0, coalesce(CAST(date_diff('hour', hour, next_hour) AS BIGINT), 1))) AS k
  FROM known)
SELECT station_id, hour + k * INTERVAL 1 HOUR AS hour,
  CASE WHEN k = 0 THEN v ELSE v + (next_v - v) * k / span END AS wave_height_m,
  k > 0 AS filled
FROM steps
"""

SWELL_WINDOW_HOURS_SQL = _SC + f"""
, h AS (
  SELECT station_id, date_trunc('hour', "timestamp") AS hour, min(swell_height_m) AS lo,
    max(swell_height_m) AS hi, min(swell_period_s) AS period
  FROM surf_conditions
  WHERE "timestamp" IS NOT NULL AND swell_height_m IS NOT NULL AND swell_period_s IS NOT NULL
  GROUP BY 1, 2)
SELECT station_id, CAST(hour AS DATE) AS date, count(*) AS observed_hours,
  count(*) FILTER (WHERE lo >= {SWELL_WINDOW_MIN_HEIGHT_M} AND hi <= {SWELL_WINDOW_MAX_HEIGHT_M}
    AND period >= {SWELL_WINDOW_MIN_PERIOD_S}) AS window_hours
FROM h GROUP BY 1, 2
"""

LONGEST_SWELL_WINDOW_SQL = _SC + f"""
, h AS (
  SELECT station_id, date_trunc('hour', "timestamp") AS hour, min(swell_height_m) AS lo,
    max(swell_height_m) AS hi, min(swell_period_s) AS period
  FROM surf_conditions
  WHERE "timestamp" IS NOT NULL AND swell_height_m IS NOT NULL AND swell_period_s IS NOT NULL
  GROUP BY 1, 2),
f AS (
  SELECT station_id, CAST(hour AS DATE) AS date, hour,
    lo >= {SWELL_WINDOW_MIN_HEIGHT_M} AND hi <= {SWELL_WINDOW_MAX_HEIGHT_M}
      AND period >= {SWELL_WINDOW_MIN_PERIOD_S} AS in_band
  FROM h),
k AS (
  SELECT *, CASE WHEN in_band THEN hour(hour) - row_number() OVER (
    PARTITION BY station_id, date, in_band ORDER BY hour) END AS island
  FROM f),
r AS (
  SELECT station_id, date, island, count(*) FILTER (WHERE in_band) AS len, min(hour) AS start
  FROM k GROUP BY 1, 2, 3),
m AS (SELECT station_id, date, max(len) AS longest FROM r GROUP BY 1, 2)
SELECT m.station_id, m.date, m.longest AS longest_window_hours,
  (SELECT min(r.start) FROM r WHERE r.station_id = m.station_id AND r.date = m.date
     AND r.len = m.longest AND m.longest > 0) AS window_start
FROM m
"""
