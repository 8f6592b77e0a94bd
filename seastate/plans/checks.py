"""The silver data tests, separately and as one stored test run."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seastate.operators.quality import (
    accepted_values_violations, not_null_violations, unique_key_violations,
)
from seastate.plans.silver import LATEST_FORECASTS_SQL, LATEST_OBSERVATIONS_SQL
from seastate.schemas import FORECAST_KEY, OBSERVATION_KEY, STEEPNESS_CLASSES

OBS_MODEL = "stg_buoy_observations"
FC_MODEL = "stg_marine_forecasts"


def check_not_null(silver_obs: DataFrame, silver_fc: DataFrame) -> DataFrame:
    """NULL counts of the silver key columns: one row per checked column.

    Each model is scanned once, counting every checked column together.
    """
    def counts(df: DataFrame, model: str, cols) -> DataFrame:
        wide = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in cols])
        pairs = ", ".join(f"'{c}', `{c}`" for c in cols)
        return wide.selectExpr(f"'{model}' AS model",
                               f"stack({len(cols)}, {pairs}) AS (column_name, failures)")

    out = counts(silver_obs, OBS_MODEL, ["station_id", "timestamp"]).unionByName(
        counts(silver_fc, FC_MODEL, ["forecast_issued_at", "valid_time"]))
    return out.withColumn("passed", F.col("failures") == 0)


def check_accepted_values(silver_obs: DataFrame) -> DataFrame:
    """Unexpected steepness values and how many silver rows hold each."""
    return accepted_values_violations(silver_obs, "steepness", STEEPNESS_CLASSES)


def check_unique_key(raw_obs: DataFrame, raw_fc: DataFrame, silver_obs: DataFrame,
                     silver_fc: DataFrame) -> DataFrame:
    """Duplicated key values of both models on silver and on bronze."""
    def summary(df: DataFrame, keys, layer: str, model: str) -> DataFrame:
        v = unique_key_violations(df, keys)
        return v.agg(F.count(F.lit(1)).alias("duplicated_keys"),
                     F.coalesce(F.sum("rows"), F.lit(0)).alias("duplicate_rows")).select(
            F.lit(layer).alias("layer"), F.lit(model).alias("model"),
            "duplicated_keys", "duplicate_rows",
            (F.col("duplicated_keys") == 0).alias("passed"))

    return (summary(silver_obs, OBSERVATION_KEY, "silver", "observations")
            .unionByName(summary(silver_fc, FORECAST_KEY, "silver", "forecasts"))
            .unionByName(summary(raw_obs, OBSERVATION_KEY, "bronze", "observations"))
            .unionByName(summary(raw_fc, FORECAST_KEY, "bronze", "forecasts")))


# The seven silver tests, in the order they are reported.
QUALITY_TESTS = (
    "not_null_obs_station_id", "not_null_obs_timestamp", "accepted_values_obs_steepness",
    "unique_obs_key", "not_null_fc_forecast_issued_at", "not_null_fc_valid_time",
    "unique_fc_key",
)


def quality_violations(silver_obs: DataFrame, silver_fc: DataFrame) -> DataFrame:
    """Every violating row (or duplicated key value) of the seven tests, as
    ``(test_name, detail)`` with the offending row serialised to JSON."""
    def tagged(name: str, df: DataFrame) -> DataFrame:
        return df.select(F.lit(name).alias("test_name"),
                         F.to_json(F.struct(*df.columns)).alias("detail"))

    accepted = silver_obs.where(F.col("steepness").isNotNull()
                                & ~F.col("steepness").isin(*STEEPNESS_CLASSES))
    parts = [
        tagged("not_null_obs_station_id", not_null_violations(silver_obs, "station_id")),
        tagged("not_null_obs_timestamp", not_null_violations(silver_obs, "timestamp")),
        tagged("accepted_values_obs_steepness", accepted),
        tagged("unique_obs_key", unique_key_violations(silver_obs, OBSERVATION_KEY)),
        tagged("not_null_fc_forecast_issued_at",
               not_null_violations(silver_fc, "forecast_issued_at")),
        tagged("not_null_fc_valid_time", not_null_violations(silver_fc, "valid_time")),
        tagged("unique_fc_key", unique_key_violations(silver_fc, FORECAST_KEY)),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def quality_test_run(silver_obs: DataFrame, silver_fc: DataFrame, store_dir: str) -> DataFrame:
    """Run the seven tests as one job, store their violations, report each test.

    Violations are written once, partitioned by test, under ``store_dir`` so
    they can be inspected; the report is then counted from what was stored.
    """
    spark = silver_obs.sparkSession
    path = os.path.join(store_dir, "violations")
    (quality_violations(silver_obs, silver_fc)
     .write.mode("errorifexists").partitionBy("test_name").parquet(path))
    stored = (spark.read.schema("detail string, test_name string").parquet(path)
              .groupBy("test_name").agg(F.count(F.lit(1)).alias("failures")))
    tests = spark.createDataFrame([(t,) for t in QUALITY_TESTS], "test_name string")
    return (tests.join(stored, "test_name", "left")
            .select("test_name", F.coalesce(F.col("failures"), F.lit(0)).alias("failures"))
            .withColumn("status", F.when(F.col("failures") == 0, "pass").otherwise("fail")))


_SILVER = (f"WITH latest_observations AS ({LATEST_OBSERVATIONS_SQL}),\n"
           f"latest_forecasts AS ({LATEST_FORECASTS_SQL})\n")

CHECK_NOT_NULL_SQL = _SILVER + """
SELECT 'stg_buoy_observations' AS model, 'station_id' AS column_name,
  count(*) FILTER (WHERE station_id IS NULL) AS failures FROM latest_observations
UNION ALL SELECT 'stg_buoy_observations', 'timestamp',
  count(*) FILTER (WHERE "timestamp" IS NULL) FROM latest_observations
UNION ALL SELECT 'stg_marine_forecasts', 'forecast_issued_at',
  count(*) FILTER (WHERE forecast_issued_at IS NULL) FROM latest_forecasts
UNION ALL SELECT 'stg_marine_forecasts', 'valid_time',
  count(*) FILTER (WHERE valid_time IS NULL) FROM latest_forecasts
"""
CHECK_NOT_NULL_SQL = ("SELECT model, column_name, failures, failures = 0 AS passed FROM ("
                      + CHECK_NOT_NULL_SQL + ") c")

CHECK_ACCEPTED_VALUES_SQL = f"WITH latest_observations AS ({LATEST_OBSERVATIONS_SQL})\n" + """
SELECT steepness, count(*) AS failures FROM latest_observations
WHERE steepness IS NOT NULL AND steepness NOT IN ('SWELL', 'VERY_STEEP', 'STEEP', 'AVERAGE')
GROUP BY steepness
"""


def _dup_sql(table: str, keys: str, layer: str, model: str) -> str:
    return (f"SELECT '{layer}' AS layer, '{model}' AS model, count(*) AS duplicated_keys, "
            f"coalesce(sum(n), 0) AS duplicate_rows, count(*) = 0 AS passed FROM "
            f"(SELECT {keys}, count(*) AS n FROM {table} GROUP BY ALL HAVING count(*) > 1) d")


_OBS_KEYS = 'station_id, "timestamp"'
_FC_KEYS = "latitude, longitude, forecast_issued_at, valid_time"

CHECK_UNIQUE_KEY_SQL = _SILVER + "\nUNION ALL\n".join([
    _dup_sql("latest_observations", _OBS_KEYS, "silver", "observations"),
    _dup_sql("latest_forecasts", _FC_KEYS, "silver", "forecasts"),
    _dup_sql("raw_buoy_observations", _OBS_KEYS, "bronze", "observations"),
    _dup_sql("raw_marine_forecasts", _FC_KEYS, "bronze", "forecasts"),
])

QUALITY_TEST_RUN_SQL = _SILVER + """,
r AS (
  SELECT 'not_null_obs_station_id' AS test_name,
    count(*) FILTER (WHERE station_id IS NULL) AS failures FROM latest_observations
  UNION ALL SELECT 'not_null_obs_timestamp', count(*) FILTER (WHERE "timestamp" IS NULL)
    FROM latest_observations
  UNION ALL SELECT 'accepted_values_obs_steepness', count(*) FILTER (
    WHERE steepness IS NOT NULL
      AND steepness NOT IN ('SWELL', 'VERY_STEEP', 'STEEP', 'AVERAGE'))
    FROM latest_observations
  UNION ALL SELECT 'unique_obs_key', count(*) FROM (
    SELECT station_id, "timestamp" FROM latest_observations GROUP BY ALL
    HAVING count(*) > 1) u
  UNION ALL SELECT 'not_null_fc_forecast_issued_at',
    count(*) FILTER (WHERE forecast_issued_at IS NULL) FROM latest_forecasts
  UNION ALL SELECT 'not_null_fc_valid_time', count(*) FILTER (WHERE valid_time IS NULL)
    FROM latest_forecasts
  UNION ALL SELECT 'unique_fc_key', count(*) FROM (
    SELECT latitude, longitude, forecast_issued_at, valid_time FROM latest_forecasts
    GROUP BY ALL HAVING count(*) > 1) u)
SELECT test_name, failures, CASE WHEN failures = 0 THEN 'pass' ELSE 'fail' END AS status
FROM r
"""
