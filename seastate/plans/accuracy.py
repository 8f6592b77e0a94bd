"""Forecast accuracy: pair forecasts with what was observed in their valid hour.

Pairing is an equi-join on the hour, so Spark plans it as a hash or
sort-merge join (AQE turns a small side into a broadcast at run time from
measured sizes, with sort-merge as the fallback). It is never a range or
Cartesian join, and sub-hourly observations each make their own pair.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from seastate.functions import hour_floor
from seastate.operators.stats import error_summary, exact_mean
from seastate.plans.marts import MARINE_FORECASTS_SQL, SURF_CONDITIONS_SQL
from seastate.storage import cut_lineage

# The single site the project was first built for, and its forecast location.
DEFAULT_STATION = "590001"
DEFAULT_LOCATION = (33.418, -118.012)

ACCURACY_COLUMNS = [
    "valid_time", "forecast_issued_at", "lead_time_hours",
    "forecast_wave_height_m", "observed_wave_height_m",
    "wave_height_error_m", "wave_height_abs_error_m",
    "forecast_swell_height_m", "observed_swell_height_m", "swell_height_error_m",
]


def _observed_by_hour(conditions: DataFrame) -> DataFrame:
    return conditions.select(
        "station_id", F.col("timestamp").alias("observed_at"),
        hour_floor("timestamp").alias("valid_time"),
        F.col("wave_height_m").alias("observed_wave_height_m"),
        F.col("swell_height_m").alias("observed_swell_height_m"))


def _forecast_side(forecasts: DataFrame) -> DataFrame:
    return forecasts.select(
        "latitude", "longitude", "valid_time", "forecast_issued_at", "lead_time_hours",
        F.col("wave_height_m").alias("forecast_wave_height_m"),
        F.col("swell_height_m").alias("forecast_swell_height_m"))


def _errors(pairs: DataFrame) -> DataFrame:
    wave_err = F.col("observed_wave_height_m") - F.col("forecast_wave_height_m")
    return pairs.withColumns({
        "wave_height_error_m": wave_err,
        "wave_height_abs_error_m": F.abs(wave_err),
        "swell_height_error_m": F.col("observed_swell_height_m")
        - F.col("forecast_swell_height_m"),
    })


def forecast_accuracy_single_site(forecasts: DataFrame, conditions: DataFrame,
                                  station_id: str = DEFAULT_STATION,
                                  location: tuple[float, float] = DEFAULT_LOCATION
                                  ) -> DataFrame:
    """Every forecast issue at ``location`` paired with every observation of
    ``station_id`` in its valid hour (many-to-many, no lead-time filter).

    Both filters are on scan columns, so they reach the Parquet readers.
    """
    lat, lon = location
    fc = _forecast_side(forecasts).where((F.col("latitude") == F.lit(lat))
                                         & (F.col("longitude") == F.lit(lon)))
    obs = _observed_by_hour(conditions).where(F.col("station_id") == F.lit(station_id))
    return _errors(fc.join(obs, "valid_time")).select(*ACCURACY_COLUMNS)


BY_SITE_COLUMNS = ["station_id", "observed_at", *ACCURACY_COLUMNS]


def forecast_accuracy_by_site(forecasts: DataFrame, conditions: DataFrame,
                              stations: DataFrame) -> DataFrame:
    """Each forecast paired with its own station's observations in the valid hour.

    A forecast belongs to the station(s) registered at exactly its
    coordinates. The site lookup is a join with the station registry (tiny
    next to the forecasts; AQE broadcasts it when its measured size allows),
    then the pairs come from an equi-join on (station_id, hour).
    """
    sites = stations.select("station_id", "latitude", "longitude")
    fc = _forecast_side(forecasts).join(sites, ["latitude", "longitude"])
    pairs = fc.join(_observed_by_hour(conditions), ["station_id", "valid_time"])
    return _errors(pairs).select(*BY_SITE_COLUMNS)


def _with_both_heights(pairs: DataFrame) -> DataFrame:
    return pairs.where(F.col("forecast_wave_height_m").isNotNull()
                       & F.col("observed_wave_height_m").isNotNull())


def error_by_lead_time(pairs: DataFrame) -> DataFrame:
    """Count, bias, mean absolute error and RMSE of wave height per lead time."""
    return (_with_both_heights(pairs).groupBy("lead_time_hours")
            .agg(*error_summary(F.col("wave_height_error_m"),
                                F.col("wave_height_abs_error_m"))))


def error_by_site_and_lead(pairs: DataFrame) -> DataFrame:
    """Wave-height error per station and lead time."""
    return (_with_both_heights(pairs).groupBy("station_id", "lead_time_hours")
            .agg(*error_summary(F.col("wave_height_error_m"),
                                F.col("wave_height_abs_error_m"))))


def error_by_observed_direction(forecasts: DataFrame, conditions: DataFrame,
                                stations: DataFrame) -> DataFrame:
    """Wave-height error per compass sector of the observed mean wave direction.

    Scores forecasts issued at or before their valid hour (lead >= 0) against
    their own station's observations, grouped by the sector the sea came from
    (``wave_direction_compass`` of the conditions mart; NULL where the buoy
    reported no direction), so a directional bias shows up as one sector's
    bias standing apart. The pairing is the by-site equi-join with the
    direction carried along; the seventeen groups aggregate map-side, so a
    dominant sector never gathers its rows in one task.
    """
    sites = stations.select("station_id", "latitude", "longitude")
    fc = (_forecast_side(forecasts).where(F.col("lead_time_hours") >= 0)
          .join(sites, ["latitude", "longitude"]))
    obs = conditions.select(
        "station_id", hour_floor("timestamp").alias("valid_time"),
        F.col("wave_height_m").alias("observed_wave_height_m"),
        F.col("wave_direction_compass").alias("observed_wave_direction_compass"))
    error = F.col("observed_wave_height_m") - F.col("forecast_wave_height_m")
    return (_with_both_heights(fc.join(obs, ["station_id", "valid_time"]))
            .groupBy("observed_wave_direction_compass")
            .agg(*error_summary(error, F.abs(error))))


def lead_day(lead_hours_col) -> F.Column:
    """Forecast day of a lead time: -24..-1 is day -1, 0..23 is day 0."""
    return F.floor(lead_hours_col / 24).cast("int")


def error_by_month_and_lead(pairs: DataFrame) -> DataFrame:
    """Wave-height error per UTC calendar month of the valid time and forecast day."""
    return (_with_both_heights(pairs)
            .withColumns({"month": F.trunc(F.col("valid_time").cast("date"), "month"),
                          "lead_day": lead_day(F.col("lead_time_hours"))})
            .groupBy("month", "lead_day")
            .agg(*error_summary(F.col("wave_height_error_m"),
                                F.col("wave_height_abs_error_m"))))


def error_quantiles_by_lead(pairs: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of absolute error per lead time.

    ``percentile_approx`` merges fixed-size sketches, so a lead time with
    billions of pairs never gathers its rows in one place; the rank error is
    at most n / ``accuracy``.
    """
    return (pairs.where(F.col("wave_height_abs_error_m").isNotNull())
            .groupBy("lead_time_hours")
            .agg(F.count(F.lit(1)).alias("pairs"),
                 F.percentile_approx("wave_height_abs_error_m", [0.5, 0.9], accuracy)
                 .alias("_q"))
            .select("lead_time_hours", "pairs", F.col("_q")[0].alias("p50_m"),
                    F.col("_q")[1].alias("p90_m")))


def forecast_asof_accuracy(forecasts: DataFrame, conditions: DataFrame,
                           stations: DataFrame, horizon_hours: int = 24) -> DataFrame:
    """Score each observation against the newest forecast for its hour issued at
    least ``horizon_hours`` before the observation.

    Candidates come from the (station, hour) equi-join, so each observation
    sees only the few issues of its own valid hour; the newest is then kept
    with a top-1 window on the observation key.
    """
    sites = stations.select("station_id", "latitude", "longitude")
    fc = (forecasts.select("latitude", "longitude", "valid_time", "forecast_issued_at",
                           F.col("wave_height_m").alias("forecast_wave_height_m"))
          .join(sites, ["latitude", "longitude"]))
    obs = _observed_by_hour(conditions.where(F.col("timestamp").isNotNull()))
    cand = (obs.join(fc, ["station_id", "valid_time"])
            .where(F.col("forecast_issued_at")
                   <= F.timestamp_add("HOUR", F.lit(-horizon_hours), F.col("observed_at"))))
    w = Window.partitionBy("station_id", "observed_at").orderBy(
        F.col("forecast_issued_at").desc())
    best = cand.withColumn("_r", F.row_number().over(w)).where("_r = 1")
    return best.select(
        "station_id", "observed_at", "forecast_issued_at", "forecast_wave_height_m",
        "observed_wave_height_m",
        (F.col("observed_wave_height_m") - F.col("forecast_wave_height_m"))
        .alias("wave_height_error_m"))


def forecast_skill_vs_persistence(pairs: DataFrame, conditions: DataFrame,
                                  by: tuple[str, ...] = ("lead_time_hours",)) -> DataFrame:
    """Forecast error against a persistence baseline at each non-negative lead
    (grouped by ``by``, for example per station and lead).

    The persistence value of a pair is the station's last non-NULL wave
    height observed at or before the issue time, found with a bucketed as-of
    lookup that never gathers a whole station in one task.

    The scored pairs are read twice (for their distinct issues and for the
    scoring) and the as-of lookup reads its series twice, so both are stored
    narrow, once, in the shared checkpoint folder rather than rebuilt from
    bronze for each use.
    """
    from seastate.operators.asof import asof_latest

    keep = list(dict.fromkeys([*by, "station_id", "forecast_issued_at",
                               "wave_height_abs_error_m", "observed_wave_height_m"]))
    valid = cut_lineage(pairs.where((F.col("lead_time_hours") >= 0)
                                    & F.col("forecast_wave_height_m").isNotNull()
                                    & F.col("observed_wave_height_m").isNotNull())
                        .select(*keep))
    issues = valid.select("station_id", "forecast_issued_at").distinct()
    series = cut_lineage(conditions.where(F.col("timestamp").isNotNull()
                                          & F.col("wave_height_m").isNotNull())
                         .select("station_id", "timestamp",
                                 F.col("wave_height_m").alias("persistence_m")))
    persisted = asof_latest(issues, series, by=["station_id"],
                            event_time="forecast_issued_at", series_time="timestamp",
                            values=["persistence_m"])
    scored = (valid.join(persisted, ["station_id", "forecast_issued_at"])
              .where(F.col("persistence_m").isNotNull()))
    agg = scored.groupBy(*by).agg(
        F.count(F.lit(1)).alias("pairs"),
        exact_mean(F.col("wave_height_abs_error_m")).alias("mae_forecast_m"),
        exact_mean(F.abs(F.col("observed_wave_height_m") - F.col("persistence_m")))
        .alias("mae_persistence_m"))
    return agg.withColumn(
        "skill", F.when(F.col("mae_persistence_m") != 0,
                        1 - F.col("mae_forecast_m") / F.col("mae_persistence_m")))


def accuracy_stratified_sample(pairs: DataFrame, k: int = 100, seed: int = 7) -> DataFrame:
    """Up to ``k`` pairs per lead time, drawn uniformly without replacement.

    Each pair's draw is a seeded hash of its key, so the sample is the same
    for the same seed and input however the data is partitioned. Keeping the
    ``k`` smallest draws per lead time plans as a partial ``WindowGroupLimit``
    before the shuffle: no lead time's full population is ever moved.
    """
    draw = F.xxhash64(F.lit(seed), "station_id", "observed_at", "forecast_issued_at")
    w = Window.partitionBy("lead_time_hours").orderBy(
        "_draw", "station_id", "observed_at", "forecast_issued_at")
    return (pairs.withColumn("_draw", draw)
            .withColumn("_r", F.row_number().over(w))
            .where(F.col("_r") <= k)
            .select("station_id", "observed_at", "forecast_issued_at", "lead_time_hours",
                    "forecast_wave_height_m", "observed_wave_height_m",
                    "wave_height_error_m"))


def forecast_bias_correction(pairs: DataFrame) -> DataFrame:
    """Per forecast day, least-squares fit of observed = intercept + slope * forecast.

    Covariance and variance aggregates merge partial moments exactly the way
    a distributed fit needs, so each lead day is one pass with map-side
    combining. r2 is the squared correlation, which equals 1 - SSres/SStot for
    an ordinary least-squares line with intercept.
    """
    x, y = F.col("forecast_wave_height_m"), F.col("observed_wave_height_m")
    g = (_with_both_heights(pairs).withColumn("lead_day", lead_day(F.col("lead_time_hours")))
         .groupBy("lead_day")
         .agg(F.count(F.lit(1)).alias("pairs"), F.var_pop(x).alias("_vx"),
              F.var_pop(y).alias("_vy"), F.covar_pop(x, y).alias("_cxy"),
              F.avg(x).alias("_mx"), F.avg(y).alias("_my")))
    slope = F.when(F.col("_vx") > 0, F.col("_cxy") / F.col("_vx"))
    r2 = F.when((F.col("_vx") > 0) & (F.col("_vy") > 0),
                F.col("_cxy") * F.col("_cxy") / (F.col("_vx") * F.col("_vy")))
    return (g.withColumn("slope", slope)
            .select("lead_day", "pairs",
                    (F.col("_my") - F.col("slope") * F.col("_mx")).alias("intercept_m"),
                    "slope", r2.alias("r2")))


# --- The same results in SQL over the tables registered under their names. ---

def _accuracy_base_sql() -> str:
    return f"""
WITH marine_forecasts AS ({MARINE_FORECASTS_SQL}),
surf_conditions AS ({SURF_CONDITIONS_SQL})
"""


FORECAST_ACCURACY_BY_SITE_SQL = _accuracy_base_sql() + """,
pairs AS (
  SELECT s.station_id, o."timestamp" AS observed_at, f.valid_time, f.forecast_issued_at,
    f.lead_time_hours, f.wave_height_m AS forecast_wave_height_m,
    o.wave_height_m AS observed_wave_height_m,
    o.wave_height_m - f.wave_height_m AS wave_height_error_m,
    abs(o.wave_height_m - f.wave_height_m) AS wave_height_abs_error_m,
    f.swell_height_m AS forecast_swell_height_m, o.swell_height_m AS observed_swell_height_m,
    o.swell_height_m - f.swell_height_m AS swell_height_error_m
  FROM marine_forecasts f
  JOIN stations s ON s.latitude = f.latitude AND s.longitude = f.longitude
  JOIN surf_conditions o ON o.station_id = s.station_id
   AND f.valid_time = date_trunc('hour', o."timestamp"))
"""

ACCURACY_PAIRS_SQL = FORECAST_ACCURACY_BY_SITE_SQL
FORECAST_ACCURACY_BY_SITE_SQL = ACCURACY_PAIRS_SQL + "SELECT * FROM pairs"

_ERROR_SUMMARY_SQL = """count(*) AS pairs, avg(wave_height_error_m) AS bias_m,
  avg(wave_height_abs_error_m) AS mae_m,
  sqrt(avg(wave_height_error_m * wave_height_error_m)) AS rmse_m"""
_BOTH_HEIGHTS_SQL = ("forecast_wave_height_m IS NOT NULL "
                     "AND observed_wave_height_m IS NOT NULL")

ERROR_BY_LEAD_TIME_SQL = ACCURACY_PAIRS_SQL + f"""
SELECT lead_time_hours, {_ERROR_SUMMARY_SQL}
FROM pairs WHERE {_BOTH_HEIGHTS_SQL} GROUP BY lead_time_hours
"""

ERROR_BY_SITE_AND_LEAD_SQL = ACCURACY_PAIRS_SQL + f"""
SELECT station_id, lead_time_hours, {_ERROR_SUMMARY_SQL}
FROM pairs WHERE {_BOTH_HEIGHTS_SQL} GROUP BY station_id, lead_time_hours
"""

ERROR_BY_MONTH_AND_LEAD_SQL = ACCURACY_PAIRS_SQL + f"""
SELECT CAST(date_trunc('month', valid_time) AS DATE) AS month,
  CAST(floor(lead_time_hours / 24) AS INTEGER) AS lead_day, {_ERROR_SUMMARY_SQL}
FROM pairs WHERE {_BOTH_HEIGHTS_SQL} GROUP BY 1, 2
"""

ERROR_BY_OBSERVED_DIRECTION_SQL = _accuracy_base_sql() + f"""
SELECT o.wave_direction_compass AS observed_wave_direction_compass,
  count(*) AS pairs, avg(o.wave_height_m - f.wave_height_m) AS bias_m,
  avg(abs(o.wave_height_m - f.wave_height_m)) AS mae_m,
  sqrt(avg((o.wave_height_m - f.wave_height_m) * (o.wave_height_m - f.wave_height_m))) AS rmse_m
FROM marine_forecasts f
JOIN stations s ON s.latitude = f.latitude AND s.longitude = f.longitude
JOIN surf_conditions o ON o.station_id = s.station_id
 AND f.valid_time = date_trunc('hour', o."timestamp")
WHERE f.lead_time_hours >= 0 AND f.wave_height_m IS NOT NULL AND o.wave_height_m IS NOT NULL
GROUP BY 1
"""

FORECAST_ASOF_ACCURACY_SQL = _accuracy_base_sql() + """
SELECT station_id, observed_at, forecast_issued_at, forecast_wave_height_m,
  observed_wave_height_m, observed_wave_height_m - forecast_wave_height_m AS wave_height_error_m
FROM (
  SELECT s.station_id, o."timestamp" AS observed_at, f.forecast_issued_at,
    f.wave_height_m AS forecast_wave_height_m, o.wave_height_m AS observed_wave_height_m,
    row_number() OVER (PARTITION BY s.station_id, o."timestamp"
                       ORDER BY f.forecast_issued_at DESC) AS rn
  FROM surf_conditions o
  JOIN stations s ON s.station_id = o.station_id
  JOIN marine_forecasts f ON f.latitude = s.latitude AND f.longitude = s.longitude
   AND f.valid_time = date_trunc('hour', o."timestamp")
   AND f.forecast_issued_at <= o."timestamp" - INTERVAL 24 HOUR
  WHERE o."timestamp" IS NOT NULL) c
WHERE rn = 1
"""

FORECAST_SKILL_VS_PERSISTENCE_SQL = ACCURACY_PAIRS_SQL + """,
scored AS (
  SELECT p.lead_time_hours, p.wave_height_abs_error_m, p.observed_wave_height_m,
    (SELECT o.wave_height_m FROM surf_conditions o
      WHERE o.station_id = p.station_id AND o."timestamp" <= p.forecast_issued_at
        AND o.wave_height_m IS NOT NULL
      ORDER BY o."timestamp" DESC LIMIT 1) AS persistence_m
  FROM pairs p
  WHERE p.lead_time_hours >= 0 AND p.forecast_wave_height_m IS NOT NULL
    AND p.observed_wave_height_m IS NOT NULL)
SELECT lead_time_hours, count(*) AS pairs,
  avg(wave_height_abs_error_m) AS mae_forecast_m,
  avg(abs(observed_wave_height_m - persistence_m)) AS mae_persistence_m,
  CASE WHEN avg(abs(observed_wave_height_m - persistence_m)) = 0 THEN NULL
       ELSE 1 - avg(wave_height_abs_error_m)
                / avg(abs(observed_wave_height_m - persistence_m)) END AS skill
FROM scored WHERE persistence_m IS NOT NULL
GROUP BY lead_time_hours
"""

FORECAST_SKILL_BY_SITE_SQL = FORECAST_SKILL_VS_PERSISTENCE_SQL.replace(
    "SELECT p.lead_time_hours,", "SELECT p.station_id, p.lead_time_hours,").replace(
    "SELECT lead_time_hours, count(*) AS pairs,",
    "SELECT station_id, lead_time_hours, count(*) AS pairs,").replace(
    "GROUP BY lead_time_hours", "GROUP BY station_id, lead_time_hours")

FORECAST_BIAS_CORRECTION_SQL = ACCURACY_PAIRS_SQL + f""",
g AS (
  SELECT CAST(floor(lead_time_hours / 24) AS INTEGER) AS lead_day, count(*) AS pairs,
    var_pop(forecast_wave_height_m) AS vx, var_pop(observed_wave_height_m) AS vy,
    covar_pop(forecast_wave_height_m, observed_wave_height_m) AS cxy,
    avg(forecast_wave_height_m) AS mx, avg(observed_wave_height_m) AS my
  FROM pairs WHERE {_BOTH_HEIGHTS_SQL} GROUP BY 1)
SELECT lead_day, pairs,
  CASE WHEN vx > 0 THEN my - (cxy / vx) * mx END AS intercept_m,
  CASE WHEN vx > 0 THEN cxy / vx END AS slope,
  CASE WHEN vx > 0 AND vy > 0 THEN cxy * cxy / (vx * vy) END AS r2
FROM g
"""
