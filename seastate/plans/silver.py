"""Silver layer: the latest loaded version of every observation and forecast."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seastate.operators.latest import latest_per_key
from seastate.schemas import (
    FORECAST_KEY, FORECAST_VARIABLES, LOAD_ORDER, OBSERVATION_KEY, OBSERVATION_MEASURES,
)

OBSERVATION_COLUMNS = [*OBSERVATION_KEY, *OBSERVATION_MEASURES]
FORECAST_COLUMNS = [*FORECAST_KEY, *FORECAST_VARIABLES]


def latest_observations(raw_obs: DataFrame) -> DataFrame:
    """One row per (station_id, timestamp): the most recently loaded version.

    Versions order by ``_loaded_at``, then ``_source_file``, then
    ``_source_row``, all descending; the winner is taken whole, so a later
    NULL replaces an older value. Adding copies of bronze rows changes nothing.
    """
    return latest_per_key(raw_obs, OBSERVATION_KEY, LOAD_ORDER, OBSERVATION_COLUMNS)


def latest_forecasts(raw_fc: DataFrame) -> DataFrame:
    """One row per (latitude, longitude, forecast_issued_at, valid_time).

    Every issue time of a valid hour survives; only reloads of the same
    issue collapse to their latest version.
    """
    return latest_per_key(raw_fc, FORECAST_KEY, LOAD_ORDER, FORECAST_COLUMNS)


def observations_as_of(raw_obs: DataFrame, load_time) -> DataFrame:
    """Silver observations as they stood once everything loaded by ``load_time`` was in.

    The filter on ``_loaded_at`` sits below the window, so it reaches the scan.
    """
    return latest_observations(raw_obs.where(F.col("_loaded_at") <= F.lit(load_time)))


LATEST_OBSERVATIONS_SQL = f"""
SELECT {", ".join(OBSERVATION_COLUMNS)}
FROM (
  SELECT *, row_number() OVER (
    PARTITION BY station_id, "timestamp"
    ORDER BY _loaded_at DESC, _source_file DESC, _source_row DESC) AS rn
  FROM raw_buoy_observations) ranked
WHERE rn = 1
"""

LATEST_FORECASTS_SQL = f"""
SELECT {", ".join(FORECAST_COLUMNS)}
FROM (
  SELECT *, row_number() OVER (
    PARTITION BY latitude, longitude, forecast_issued_at, valid_time
    ORDER BY _loaded_at DESC, _source_file DESC, _source_row DESC) AS rn
  FROM raw_marine_forecasts) ranked
WHERE rn = 1
"""


# Load time up to which the as-of rebuild runs when no other is given.
DEFAULT_AS_OF = "2026-01-01 00:00:00"


def observations_as_of_sql(load_time: str) -> str:
    """``LATEST_OBSERVATIONS_SQL`` restricted to rows loaded by ``load_time``."""
    return LATEST_OBSERVATIONS_SQL.replace(
        "FROM raw_buoy_observations)",
        f"FROM raw_buoy_observations WHERE _loaded_at <= TIMESTAMP '{load_time}')")


SILVER_AS_OF_SQL = observations_as_of_sql(DEFAULT_AS_OF)
