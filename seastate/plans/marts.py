"""Marts: readable conditions and forecast tables, coverage and preview."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seastate.functions import (
    COMPASS_POINTS, DEFAULT_LOCAL_ZONE, celsius_to_fahrenheit, degrees_to_compass, lead_hours,
    metres_to_feet, utc_to_local,
)
from seastate.plans.silver import LATEST_FORECASTS_SQL, LATEST_OBSERVATIONS_SQL, latest_observations


def surf_conditions(silver_obs: DataFrame, zone: str = DEFAULT_LOCAL_ZONE) -> DataFrame:
    """Conditions mart: local time, feet, Fahrenheit and compass labels."""
    c = F.col
    return silver_obs.select(
        "station_id", "timestamp",
        utc_to_local("timestamp", zone).alias("timestamp_local"),
        c("wvht").alias("wave_height_m"), metres_to_feet(c("wvht")).alias("wave_height_ft"),
        c("swh").alias("swell_height_m"), metres_to_feet(c("swh")).alias("swell_height_ft"),
        c("swp").alias("swell_period_s"),
        c("swd").alias("swell_direction_compass"),
        c("apd").alias("avg_period_s"),
        c("wwh").alias("wind_wave_height_m"),
        metres_to_feet(c("wwh")).alias("wind_wave_height_ft"),
        c("wwp").alias("wind_wave_period_s"),
        c("wwd").alias("wind_wave_direction_compass"),
        "steepness",
        c("mwd").alias("wave_direction_deg"),
        degrees_to_compass("mwd").alias("wave_direction_compass"),
        c("wspd").alias("wind_speed_ms"),
        c("wdir").alias("wind_direction_deg"),
        degrees_to_compass("wdir").alias("wind_direction_compass"),
        c("wtmp").alias("water_temp_c"),
        celsius_to_fahrenheit(c("wtmp")).alias("water_temp_f"),
    )


def surf_conditions_base(silver_obs: DataFrame) -> DataFrame:
    """Base conditions mart: fifteen renamed metric columns, no conversions."""
    c = F.col
    return silver_obs.select(
        "station_id", "timestamp",
        c("wvht").alias("wave_height_m"), c("swh").alias("swell_height_m"),
        c("swp").alias("swell_period_s"), c("swd").alias("swell_direction_compass"),
        c("wwh").alias("wind_wave_height_m"), c("wwp").alias("wind_wave_period_s"),
        c("wwd").alias("wind_wave_direction_compass"), "steepness",
        c("apd").alias("avg_period_s"), c("mwd").alias("wave_direction_deg"),
        c("wspd").alias("wind_speed_ms"), c("wdir").alias("wind_direction_deg"),
        c("wtmp").alias("water_temp_c"),
    )


def marine_forecasts(silver_fc: DataFrame, zone: str = DEFAULT_LOCAL_ZONE) -> DataFrame:
    """Forecast mart: local times, lead time in hours, feet and compass labels."""
    c = F.col
    return silver_fc.select(
        "latitude", "longitude",
        "forecast_issued_at",
        utc_to_local("forecast_issued_at", zone).alias("forecast_issued_at_local"),
        "valid_time",
        utc_to_local("valid_time", zone).alias("valid_time_local"),
        lead_hours("forecast_issued_at", "valid_time").alias("lead_time_hours"),
        c("wave_height").alias("wave_height_m"),
        metres_to_feet(c("wave_height")).alias("wave_height_ft"),
        c("swell_wave_height").alias("swell_height_m"),
        metres_to_feet(c("swell_wave_height")).alias("swell_height_ft"),
        c("swell_wave_period").alias("swell_period_s"),
        c("wave_period").alias("avg_period_s"),
        c("wave_direction").alias("wave_direction_deg"),
        degrees_to_compass("wave_direction").alias("wave_direction_compass"),
        c("swell_wave_direction").alias("swell_direction_deg"),
        degrees_to_compass("swell_wave_direction").alias("swell_direction_compass"),
        c("wind_wave_height").alias("wind_wave_height_m"),
        metres_to_feet(c("wind_wave_height")).alias("wind_wave_height_ft"),
        c("wind_wave_period").alias("wind_wave_period_s"),
        c("wind_wave_direction").alias("wind_wave_direction_deg"),
        degrees_to_compass("wind_wave_direction").alias("wind_wave_direction_compass"),
    )


def coverage_summary(conditions: DataFrame) -> DataFrame:
    """Always one row: row count and earliest and latest observation time."""
    return conditions.agg(F.count(F.lit(1)).alias("n"),
                          F.min("timestamp").alias("earliest"),
                          F.max("timestamp").alias("latest"))


PREVIEW_COLUMNS = ["latitude", "longitude", "forecast_issued_at", "valid_time",
                   "lead_time_hours", "wave_height_m", "wave_height_ft"]


def forecast_preview(forecasts: DataFrame, n: int = 5) -> DataFrame:
    """The first ``n`` forecast rows in time order.

    ``orderBy`` followed by ``limit`` plans as a TakeOrderedAndProject: each
    task keeps its own top ``n`` and only those reach the final merge.
    """
    return (forecasts.select(*PREVIEW_COLUMNS)
            .orderBy(*[F.col(c).asc_nulls_last() for c in
                       ("valid_time", "forecast_issued_at", "latitude", "longitude")])
            .limit(n))


def observation_preview(raw_obs: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` newest observations.

    Their keys are found first, so that only those rows of bronze are compared
    and shuffled whole; the broadcast side has ``n`` rows.
    """
    newest = [F.col("timestamp").desc_nulls_last(), F.col("station_id")]
    keys = raw_obs.select("station_id", "timestamp").distinct().orderBy(*newest).limit(n)
    keys = keys.select(F.col("station_id").alias("_station"), F.col("timestamp").alias("_time"))
    rows = raw_obs.join(F.broadcast(keys), (F.col("station_id") == F.col("_station"))
                        & F.col("timestamp").eqNullSafe(F.col("_time")), "left_semi")
    return latest_observations(rows).orderBy(*newest)


def _compass_sql(col: str) -> str:
    edges = [11.25 + 22.5 * i for i in range(16)]
    labels = COMPASS_POINTS[1:]
    arms = " ".join(f"WHEN {col} >= {edges[i]} AND {col} < {edges[i + 1]} THEN '{lab}'"
                    for i, lab in enumerate(labels))
    return f"(CASE WHEN {col} IS NULL THEN NULL {arms} ELSE 'N' END)"


def _local_sql(col: str, zone: str = DEFAULT_LOCAL_ZONE) -> str:
    return f"(({col} AT TIME ZONE 'UTC') AT TIME ZONE '{zone}')"


SURF_CONDITIONS_SQL = f"""
WITH latest_observations AS ({LATEST_OBSERVATIONS_SQL})
SELECT station_id, "timestamp", {_local_sql('"timestamp"')} AS timestamp_local,
  wvht AS wave_height_m, round(wvht * 3.28084, 1) AS wave_height_ft,
  swh AS swell_height_m, round(swh * 3.28084, 1) AS swell_height_ft,
  swp AS swell_period_s, swd AS swell_direction_compass, apd AS avg_period_s,
  wwh AS wind_wave_height_m, round(wwh * 3.28084, 1) AS wind_wave_height_ft,
  wwp AS wind_wave_period_s, wwd AS wind_wave_direction_compass, steepness,
  mwd AS wave_direction_deg, {_compass_sql('mwd')} AS wave_direction_compass,
  wspd AS wind_speed_ms, wdir AS wind_direction_deg,
  {_compass_sql('wdir')} AS wind_direction_compass,
  wtmp AS water_temp_c, round(wtmp * 9 / 5 + 32, 1) AS water_temp_f
FROM latest_observations
"""

SURF_CONDITIONS_BASE_SQL = f"""
WITH latest_observations AS ({LATEST_OBSERVATIONS_SQL})
SELECT station_id, "timestamp", wvht AS wave_height_m, swh AS swell_height_m,
  swp AS swell_period_s, swd AS swell_direction_compass, wwh AS wind_wave_height_m,
  wwp AS wind_wave_period_s, wwd AS wind_wave_direction_compass, steepness,
  apd AS avg_period_s, mwd AS wave_direction_deg, wspd AS wind_speed_ms,
  wdir AS wind_direction_deg, wtmp AS water_temp_c
FROM latest_observations
"""

MARINE_FORECASTS_SQL = f"""
WITH latest_forecasts AS ({LATEST_FORECASTS_SQL})
SELECT latitude, longitude,
  forecast_issued_at, {_local_sql('forecast_issued_at')} AS forecast_issued_at_local,
  valid_time, {_local_sql('valid_time')} AS valid_time_local,
  date_diff('hour', forecast_issued_at, valid_time) AS lead_time_hours,
  wave_height AS wave_height_m, round(wave_height * 3.28084, 1) AS wave_height_ft,
  swell_wave_height AS swell_height_m,
  round(swell_wave_height * 3.28084, 1) AS swell_height_ft,
  swell_wave_period AS swell_period_s, wave_period AS avg_period_s,
  wave_direction AS wave_direction_deg,
  {_compass_sql('wave_direction')} AS wave_direction_compass,
  swell_wave_direction AS swell_direction_deg,
  {_compass_sql('swell_wave_direction')} AS swell_direction_compass,
  wind_wave_height AS wind_wave_height_m,
  round(wind_wave_height * 3.28084, 1) AS wind_wave_height_ft,
  wind_wave_period AS wind_wave_period_s,
  wind_wave_direction AS wind_wave_direction_deg,
  {_compass_sql('wind_wave_direction')} AS wind_wave_direction_compass
FROM latest_forecasts
"""

COVERAGE_SUMMARY_SQL = f"""
WITH surf_conditions AS ({SURF_CONDITIONS_SQL})
SELECT count(*) AS n, min("timestamp") AS earliest, max("timestamp") AS latest
FROM surf_conditions
"""

FORECAST_PREVIEW_SQL = f"""
WITH marine_forecasts AS ({MARINE_FORECASTS_SQL})
SELECT latitude, longitude, forecast_issued_at, valid_time, lead_time_hours,
  wave_height_m, wave_height_ft
FROM marine_forecasts
ORDER BY valid_time NULLS LAST, forecast_issued_at NULLS LAST, latitude NULLS LAST,
  longitude NULLS LAST
LIMIT 5
"""
