"""The recurring load: bronze tables that last, and marts rebuilt over all of them."""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from seastate.functions.time import instant_to_utc_ntz
from seastate.plans import marts
from seastate.plans.pipelines import (
    forecast_pull_name, ingest_buoy_feeds, ingest_forecast_pulls, ingested_bronze_rows, ingested_forecast_rows,
    observation_pull_name, transform_refresh,
)
from seastate.sources import bronze, snapshots
from seastate.storage import cut_lineage

LOADED_FILES = "table_name string, source_file string, rows bigint, loaded_at timestamp_ntz, load bigint"


def _load(spark: SparkSession, warehouse: str, table: str,
          new_rows: Callable[[DataFrame, str], tuple[DataFrame, DataFrame]]) -> None:
    """Append what no earlier run loaded to a bronze table, and note it in the load log.

    ``new_rows`` gets the files loaded so far (``_source_file``) and this load's
    time, and gives the names of the new files and their bronze rows. Each load
    has a folder of its own in the table, numbered by the log, which is written
    last. If a run dies in between, the next one writes the same folder again, so
    no row is added twice.
    """
    log = os.path.join(warehouse, "loaded_files")
    spark.createDataFrame([], LOADED_FILES).write.mode("append").parquet(log)
    known = spark.read.schema(LOADED_FILES).parquet(log).where(F.col("table_name") == table)
    number = (known.agg(F.max("load")).first()[0] or 0) + 1
    path = bronze.ensure_bronze_table(spark, warehouse, table)
    # Later than all that is stored; within a load the file names decide.
    latest = bronze.read_bronze(spark, warehouse, table).agg(F.max("_loaded_at").alias("t")).select(
        F.coalesce(F.col("t") + F.expr("INTERVAL 1 SECOND"), instant_to_utc_ntz(F.current_timestamp()))
        .cast("string")).first()[0]
    names, rows = new_rows(known.select(F.col("source_file").alias("_source_file")), latest)
    names = cut_lineage(names.distinct())
    if names.isEmpty():
        return
    schema = bronze.BRONZE_TABLES[table]
    added = os.path.join(path, f"load={number:06d}")
    rows.select(*[F.col(f.name).cast(f.dataType) for f in schema.fields]).write.mode("overwrite").parquet(added)
    counts = spark.read.schema(schema).parquet(added).groupBy("_source_file").agg(F.count(F.lit(1)).alias("rows"))
    (names.join(counts, "_source_file", "left")
     .select(F.lit(table).alias("table_name"), F.col("_source_file").alias("source_file"),
             F.coalesce("rows", F.lit(0)).alias("rows"), F.lit(latest).cast("timestamp_ntz").alias("loaded_at"),
             F.lit(number).cast("bigint").alias("load"))
     .write.mode("append").parquet(log))


def _rebuild(spark: SparkSession, warehouse: str, stations: DataFrame, run_dir: str) -> DataFrame:
    """Silver, marts, checks and ``coverage`` over all of bronze; returns the accuracy pairs."""
    pairs, _ = transform_refresh(bronze.read_bronze(spark, warehouse, "raw_buoy_observations"),
                                 bronze.read_bronze(spark, warehouse, "raw_marine_forecasts"), stations, run_dir)
    (marts.coverage_summary(spark.read.parquet(os.path.join(run_dir, "conditions")))
     .write.parquet(os.path.join(run_dir, "coverage")))
    return pairs


def recurring_refresh(landed_obs: DataFrame, landed_fc: DataFrame, stations: DataFrame, warehouse: str,
                      run_dir: str) -> DataFrame:
    """Load new snapshot files into the bronze tables of ``warehouse`` and rebuild the marts.

    ``warehouse`` lasts between runs: earlier rows stay as they are, and a file
    that an earlier run loaded is passed over. Silver, marts and checks over
    everything ever loaded go to ``run_dir``, with ``coverage``, the number and
    time span of conditions. Returns the forecast accuracy pairs.
    """
    spark = stations.sparkSession

    def from_files(landed: DataFrame, to_bronze):
        def new_rows(known: DataFrame, latest: str) -> tuple[DataFrame, DataFrame]:
            rows = snapshots.rows_with_file_position(landed, known)
            names = landed.select(F.col("source_file").alias("_source_file")).join(known, "_source_file", "left_anti")
            return names, to_bronze(rows, latest)
        return new_rows

    _load(spark, warehouse, "raw_buoy_observations", from_files(landed_obs, snapshots.observation_bronze_rows))
    _load(spark, warehouse, "raw_marine_forecasts", from_files(landed_fc, snapshots.forecast_bronze_rows))
    return _rebuild(spark, warehouse, stations, run_dir)


def recurring_feed_refresh(feeds: DataFrame, pulls: DataFrame, stations: DataFrame, warehouse: str,
                           run_dir: str) -> DataFrame:
    """Parse newly landed payloads into the bronze tables of ``warehouse`` and rebuild the marts.

    As ``recurring_refresh``, with a pull in the place of a file: payloads of a
    pull that an earlier run loaded are passed over before they are parsed, so
    both feeds of a pull must have landed by the run that loads it. ``run_dir``
    also gets the snapshots of every parsed pull, and the payloads and lines that
    could not be used, with the reason.
    """
    spark = stations.sparkSession

    def from_pulls(landed: DataFrame, name: Column, ingest, to_bronze, folder: str):
        def new_rows(known: DataFrame, latest: str) -> tuple[DataFrame, DataFrame]:
            new = landed.withColumn("_source_file", name).join(known, "_source_file", "left_anti")
            parsed = ingest(new.select(*landed.columns), os.path.join(run_dir, folder))
            return new.select("_source_file"), to_bronze(parsed, latest)
        return new_rows

    _load(spark, warehouse, "raw_buoy_observations", from_pulls(
        feeds, observation_pull_name("station_id", "pulled_at"), ingest_buoy_feeds, ingested_bronze_rows, "buoy_feeds"))
    _load(spark, warehouse, "raw_marine_forecasts", from_pulls(
        pulls, forecast_pull_name("pulled_at"), ingest_forecast_pulls, ingested_forecast_rows, "forecast_pulls"))
    return _rebuild(spark, warehouse, stations, run_dir)


def load_report(spark: SparkSession, warehouse: str) -> DataFrame:
    """Rows that each run loaded per table and file; the row without a file is the table's total."""
    log = spark.read.schema(LOADED_FILES).parquet(os.path.join(warehouse, "loaded_files"))
    return log.groupingSets([["table_name", "source_file", "loaded_at"], ["table_name"]], "table_name", "source_file",
                            "loaded_at").agg(F.sum("rows").alias("rows"))
