"""How forecasts for the same valid hour evolve across issues."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from seastate.operators.stats import exact_mean
from seastate.plans.silver import LATEST_FORECASTS_SQL

_VALID_HOUR = ["latitude", "longitude", "valid_time"]


def latest_forecast_per_valid_hour(silver_fc: DataFrame) -> DataFrame:
    """For each location and valid hour, the newest issue made no later than it.

    A grouped ``max_by`` keeps one row per valid hour with map-side partial
    aggregation; the issue filter runs before it.
    """
    packed = F.struct("forecast_issued_at", "wave_height", "swell_wave_height")
    best = (silver_fc.where(F.col("valid_time").isNotNull()
                            & (F.col("forecast_issued_at") <= F.col("valid_time")))
            .groupBy(*_VALID_HOUR)
            .agg(F.max_by(packed, F.col("forecast_issued_at")).alias("_b")))
    return best.select(*_VALID_HOUR, "_b.forecast_issued_at", "_b.wave_height",
                       "_b.swell_wave_height")


def forecast_revisions(silver_fc: DataFrame) -> DataFrame:
    """Each issue's wave-height forecast against the issue just before it."""
    w = Window.partitionBy(*_VALID_HOUR).orderBy("forecast_issued_at")
    return (silver_fc.where(F.col("valid_time").isNotNull())
            .select(*_VALID_HOUR, "forecast_issued_at", "wave_height")
            .withColumn("previous_issued_at", F.lag("forecast_issued_at").over(w))
            .withColumn("previous_wave_height", F.lag("wave_height").over(w))
            .withColumn("_n", F.row_number().over(w))
            .where(F.col("_n") > 1)
            .select(*_VALID_HOUR, "forecast_issued_at", "previous_issued_at", "wave_height",
                    "previous_wave_height",
                    (F.col("wave_height") - F.col("previous_wave_height"))
                    .alias("wave_height_change")))


def forecast_spread(silver_fc: DataFrame) -> DataFrame:
    """Spread of the wave-height forecasts made for one location and valid hour."""
    return (silver_fc.where(F.col("valid_time").isNotNull()
                            & F.col("wave_height").isNotNull())
            .groupBy(*_VALID_HOUR)
            .agg(F.count(F.lit(1)).alias("issues"), F.min("wave_height").alias("min_m"),
                 F.max("wave_height").alias("max_m"),
                 exact_mean(F.col("wave_height")).alias("mean_m"),
                 F.stddev_samp("wave_height").alias("stddev_m")))


def forecast_issue_cadence(silver_fc: DataFrame) -> DataFrame:
    """Distinct issues per location and UTC issue date, with first and last."""
    return (silver_fc.withColumn("issue_date", F.col("forecast_issued_at").cast("date"))
            .groupBy("latitude", "longitude", "issue_date")
            .agg(F.count_distinct("forecast_issued_at").alias("issues"),
                 F.min("forecast_issued_at").alias("first_issue"),
                 F.max("forecast_issued_at").alias("last_issue")))


_LF = f"WITH latest_forecasts AS ({LATEST_FORECASTS_SQL})\n"

LATEST_FORECAST_PER_VALID_HOUR_SQL = _LF + """
SELECT latitude, longitude, valid_time, forecast_issued_at, wave_height, swell_wave_height
FROM (SELECT *, row_number() OVER (PARTITION BY latitude, longitude, valid_time
                                   ORDER BY forecast_issued_at DESC) AS rn
      FROM latest_forecasts
      WHERE valid_time IS NOT NULL AND forecast_issued_at <= valid_time) r
WHERE rn = 1
"""

FORECAST_REVISIONS_SQL = _LF + """
SELECT * FROM (
  SELECT latitude, longitude, valid_time, forecast_issued_at,
    lag(forecast_issued_at) OVER w AS previous_issued_at, wave_height,
    lag(wave_height) OVER w AS previous_wave_height,
    wave_height - lag(wave_height) OVER w AS wave_height_change
  FROM latest_forecasts WHERE valid_time IS NOT NULL
  WINDOW w AS (PARTITION BY latitude, longitude, valid_time ORDER BY forecast_issued_at)) r
WHERE previous_issued_at IS NOT NULL
"""

FORECAST_SPREAD_SQL = _LF + """
SELECT latitude, longitude, valid_time, count(*) AS issues, min(wave_height) AS min_m,
  max(wave_height) AS max_m, avg(wave_height) AS mean_m, stddev_samp(wave_height) AS stddev_m
FROM latest_forecasts WHERE valid_time IS NOT NULL AND wave_height IS NOT NULL
GROUP BY 1, 2, 3
"""

FORECAST_ISSUE_CADENCE_SQL = _LF + """
SELECT latitude, longitude, CAST(forecast_issued_at AS DATE) AS issue_date,
  count(DISTINCT forecast_issued_at) AS issues, min(forecast_issued_at) AS first_issue,
  max(forecast_issued_at) AS last_issue
FROM latest_forecasts GROUP BY 1, 2, 3
"""
