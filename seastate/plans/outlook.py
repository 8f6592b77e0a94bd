"""What the newest forecasts promise for the coming days at each station."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seastate.functions import utc_to_local
from seastate.operators.latest import latest_per_key
from seastate.plans.conditions import (
    SWELL_WINDOW_MAX_HEIGHT_M, SWELL_WINDOW_MIN_HEIGHT_M, SWELL_WINDOW_MIN_PERIOD_S,
)
from seastate.schemas import LOAD_ORDER


def surf_outlook(raw_fc: DataFrame, stations: DataFrame, as_of: str | None = None) -> DataFrame:
    """Expected waves and hours of good swell per station and local day, from ``as_of`` on.

    Every coming hour counts once, by the newest issue known at ``as_of`` (the
    latest issue time of all forecasts by default). Both time limits are on
    scan columns and below the window, so past hours never reach the shuffle.
    Days follow the station's own zone, UTC when it has none.
    """
    if as_of is None:
        as_of = raw_fc.agg(F.max("forecast_issued_at").cast("string")).first()[0]
    now = F.lit(as_of).cast("timestamp_ntz")
    coming = raw_fc.where((F.col("valid_time") >= now) & (F.col("forecast_issued_at") <= now))
    newest = latest_per_key(coming, ["latitude", "longitude", "valid_time"],
                            ["forecast_issued_at", *LOAD_ORDER])
    zone = F.coalesce(F.col("time_zone"), F.lit("UTC"))
    hours = (newest.join(stations.select("station_id", "latitude", "longitude", "time_zone"),
                         ["latitude", "longitude"])
             .withColumn("_local", utc_to_local("valid_time", zone)))
    good = (F.col("swell_wave_height").between(SWELL_WINDOW_MIN_HEIGHT_M, SWELL_WINDOW_MAX_HEIGHT_M)
            & (F.col("swell_wave_period") >= SWELL_WINDOW_MIN_PERIOD_S))
    # Local times repeat in autumn, so the first hour is found by its UTC time.
    first_good = F.min(F.when(good, F.struct("valid_time", "_local")))
    return (hours.groupBy("station_id", F.col("_local").cast("date").alias("local_date"))
            .agg(F.count(F.lit(1)).alias("forecast_hours"),
                 F.max("forecast_issued_at").alias("newest_issued_at"),
                 F.min("wave_height").alias("min_wave_height_m"),
                 F.max("wave_height").alias("max_wave_height_m"),
                 F.count_if(good).alias("window_hours"),
                 first_good["_local"].alias("first_window_local")))
