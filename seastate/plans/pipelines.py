"""End-to-end runs: ingest landed feeds, load bronze, rebuild silver and marts.

Every run writes below its own folder. Intermediate results that several
outputs share (parsed lines, silver tables) are written once and read back,
which cuts lineage so that a lost executor recomputes from stored data, not
from the raw payloads.
"""

from __future__ import annotations

import os
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from seastate.functions import format_pull_stamp
from seastate.plans import accuracy, checks, marts, silver
from seastate.schemas import FORECAST_VARIABLES, OBSERVATION_MEASURES
from seastate.sources import bronze, buoy_text, forecast_json, snapshots


def in_parallel(*steps):
    """Run independent steps (each submits its own Spark jobs) concurrently.

    Spark schedules jobs from several threads at once, so small stages of
    independent outputs overlap instead of leaving executors idle. Returns
    the steps' results in order; the first failure is raised.
    """
    with ThreadPoolExecutor(max_workers=len(steps)) as pool:
        futures = [pool.submit(step) for step in steps]
        return [f.result() for f in futures]


def ingest_buoy_feeds(feeds: DataFrame, run_dir: str) -> DataFrame:
    """Parse landed text payloads once; store rejects, snapshots and pull counts.

    Writes ``parsed_lines``, ``feed_rejects``, ``observation_snapshots``
    (partitioned by pull date) and ``pull_row_counts`` under ``run_dir`` and
    returns the merged observation rows as stored in the snapshots.
    """
    spark = feeds.sparkSession
    payloads = buoy_text.dedupe_payloads(feeds)
    parsed_path = os.path.join(run_dir, "parsed_lines")
    buoy_text.parse_feed_lines(payloads).write.mode("errorifexists").parquet(parsed_path)
    parsed = spark.read.parquet(parsed_path)

    snap_path = snapshots.snapshot_folder(run_dir, "observation")
    in_parallel(
        lambda: buoy_text.feed_rejects(parsed).write.mode("errorifexists").parquet(
            os.path.join(run_dir, "feed_rejects")),
        lambda: snapshots.write_observation_snapshots(buoy_text.merge_feeds(parsed),
                                                      snap_path))
    merged = snapshots.read_observation_snapshots(spark, snap_path)
    pulls = feeds.select("station_id", "pulled_at")
    (buoy_text.pull_row_counts(pulls, parsed, merged)
     .write.mode("errorifexists").parquet(os.path.join(run_dir, "pull_row_counts")))
    return merged.select(*buoy_text.INGEST_COLUMNS)


def ingest_forecast_pulls(pulls: DataFrame, run_dir: str) -> DataFrame:
    """Validate landed forecast responses once; store rejects, rows per pull and
    hourly snapshots under ``run_dir``; return the hourly rows as stored."""
    spark = pulls.sparkSession
    parsed_path = os.path.join(run_dir, "parsed_pulls")
    (forecast_json.parse_pulls(forecast_json.dedupe_pulls(pulls))
     .write.mode("errorifexists").parquet(parsed_path))
    parsed = spark.read.parquet(parsed_path)
    snap_path = snapshots.snapshot_folder(run_dir, "forecast")
    flat = forecast_json.flatten_pulls(parsed)
    in_parallel(
        lambda: (parsed.where(F.col("reason").isNotNull())
                 .select("pull_id", "latitude", "longitude", "pulled_at", "reason")
                 .write.mode("errorifexists").parquet(os.path.join(run_dir, "pull_rejects"))),
        lambda: (forecast_json.pull_row_counts(parsed).write.mode("errorifexists")
                 .parquet(os.path.join(run_dir, "pull_row_counts"))),
        lambda: snapshots.write_forecast_snapshots(flat, snap_path))
    # Declared, since no file is left to infer it from when every pull is rejected.
    return (spark.read.schema(flat.select(*forecast_json.FLAT_COLUMNS).schema).parquet(snap_path)
            .select(*forecast_json.FLAT_COLUMNS))


def load_observation_snapshot_rows(landed: DataFrame, warehouse: str, load_time) -> DataFrame:
    """Append landed observation snapshot rows to bronze; return what this load added."""
    rows = snapshots.observation_bronze_rows(snapshots.rows_with_file_position(landed),
                                             load_time)
    bronze.append_bronze(rows, warehouse, "raw_buoy_observations")
    return _loaded(landed.sparkSession, warehouse, "raw_buoy_observations", load_time)


def load_forecast_snapshot_rows(landed: DataFrame, warehouse: str, load_time) -> DataFrame:
    """Append landed forecast snapshot rows to bronze; return what this load added."""
    rows = snapshots.forecast_bronze_rows(snapshots.rows_with_file_position(landed),
                                          load_time)
    bronze.append_bronze(rows, warehouse, "raw_marine_forecasts")
    return _loaded(landed.sparkSession, warehouse, "raw_marine_forecasts", load_time)


def _loaded(spark: SparkSession, warehouse: str, table: str, load_time) -> DataFrame:
    return (bronze.read_bronze(spark, warehouse, table)
            .where(F.col("_loaded_at") == F.lit(load_time).cast("timestamp_ntz")))


def observation_pull_name(station: str, pulled_at: str) -> Column:
    """Name of a buoy pull among the sources of bronze rows; later pulls of a station sort later."""
    return F.format_string("buoy_%s_%s", F.col(station), format_pull_stamp(pulled_at))


def forecast_pull_name(pulled_at: str) -> Column:
    """Name of a forecast pull among the sources of bronze rows."""
    return F.format_string("marine_%s", format_pull_stamp(pulled_at))


def ingested_bronze_rows(ingested: DataFrame, load_time) -> DataFrame:
    """Parsed pull rows as bronze rows.

    ``_source_file`` names the pull (station and pull stamp), so a later pull
    outranks an earlier one in the latest-wins order; ``_source_row`` numbers
    the pull's rows in a fixed content order (a window per pull, which is
    small), so ties never depend on task scheduling.
    """
    order = Window.partitionBy("station_id", "pulled_at").orderBy(
        "timestamp", *OBSERVATION_MEASURES)
    return ingested.select(
        "station_id", "timestamp", *OBSERVATION_MEASURES,
        F.lit(load_time).cast("timestamp_ntz").alias("_loaded_at"),
        observation_pull_name("station_id", "pulled_at").alias("_source_file"),
        (F.row_number().over(order) - 1).cast("bigint").alias("_source_row"))


def ingested_forecast_rows(flat: DataFrame, load_time) -> DataFrame:
    """Parsed forecast hours as bronze rows.

    ``_source_file`` names the pull and ``_source_row`` numbers its hours in a
    fixed content order, so two responses for one pull time never tie.
    """
    order = Window.partitionBy("latitude", "longitude", "forecast_issued_at").orderBy(
        "valid_time", *FORECAST_VARIABLES)
    return flat.select(
        "*", F.lit(load_time).cast("timestamp_ntz").alias("_loaded_at"),
        forecast_pull_name("forecast_issued_at").alias("_source_file"),
        (F.row_number().over(order) - 1).cast("bigint").alias("_source_row"))


# Names under which each layer is registered for SQL.
VIEW_NAMES = {
    "silver_observations": "stg_buoy_observations",
    "silver_forecasts": "stg_marine_forecasts",
    "conditions": "fct_surf_conditions",
    "forecasts": "fct_marine_forecasts",
    "accuracy": "fct_forecast_accuracy",
}


def transform_refresh(raw_obs: DataFrame, raw_fc: DataFrame, stations: DataFrame,
                      out_dir: str) -> tuple[DataFrame, DataFrame]:
    """Rebuild silver, the three marts and their views from bronze, then check.

    Bronze is registered as ``raw_*`` views and each rebuilt layer under its
    model name (``stg_*``, ``fct_*``), so every layer can be queried in SQL.
    Returns ``(accuracy_rows, check_report)``; the report and the violating
    rows are stored under ``out_dir/checks``. Silver is written once and
    every mart reads the stored copy, so each window shuffle runs once per
    refresh however many marts use it.
    """
    spark = raw_obs.sparkSession
    raw_obs.createOrReplaceTempView("raw_buoy_observations")
    raw_fc.createOrReplaceTempView("raw_marine_forecasts")

    def store(df: DataFrame, name: str) -> DataFrame:
        path = os.path.join(out_dir, name)
        df.write.mode("errorifexists").parquet(path)
        stored = spark.read.parquet(path)
        stored.createOrReplaceTempView(VIEW_NAMES[name])
        return stored

    s_obs, s_fc = in_parallel(
        lambda: store(silver.latest_observations(raw_obs), "silver_observations"),
        lambda: store(silver.latest_forecasts(raw_fc), "silver_forecasts"))
    report_path = os.path.join(out_dir, "checks", "report")

    def run_checks() -> None:
        (checks.quality_test_run(s_obs, s_fc, os.path.join(out_dir, "checks"))
         .write.mode("errorifexists").parquet(report_path))

    def build_marts() -> DataFrame:
        cond, fc = in_parallel(lambda: store(marts.surf_conditions(s_obs), "conditions"),
                               lambda: store(marts.marine_forecasts(s_fc), "forecasts"))
        return store(accuracy.forecast_accuracy_by_site(fc, cond, stations), "accuracy")

    acc, _ = in_parallel(build_marts, run_checks)
    return acc.select(*accuracy.BY_SITE_COLUMNS), spark.read.parquet(report_path)


def scheduled_refresh(feeds: DataFrame, pulls: DataFrame, landed_obs: DataFrame,
                      landed_fc: DataFrame, raw_obs: DataFrame, raw_fc: DataFrame,
                      stations: DataFrame, run_dir: str, load_time,
                      warehouse: str | None = None) -> DataFrame:
    """The recurring run: ingest, snapshot, load bronze, rebuild, check.

    Existing bronze (``raw_obs``, ``raw_fc``) is read in place; this run's
    loads are appended to the bronze tables in ``warehouse``, and silver is
    rebuilt over the union of both. Runs that name the same ``warehouse`` see
    what earlier ones loaded; without one the run has tables of its own. Returns one row per produced table and check:
    ``(step, name, rows, status)``.
    """
    spark = feeds.sparkSession
    warehouse = warehouse or os.path.join(run_dir, "bronze")
    ingested = ingest_buoy_feeds(feeds, os.path.join(run_dir, "ingest_buoy"))
    flat = ingest_forecast_pulls(pulls, os.path.join(run_dir, "ingest_forecast"))

    bronze.append_bronze(ingested_bronze_rows(ingested, load_time), warehouse,
                         "raw_buoy_observations")
    bronze.append_bronze(ingested_forecast_rows(flat, load_time), warehouse,
                         "raw_marine_forecasts")
    load_observation_snapshot_rows(landed_obs, warehouse, load_time)
    load_forecast_snapshot_rows(landed_fc, warehouse, load_time)

    all_obs = raw_obs.unionByName(bronze.read_bronze(spark, warehouse, "raw_buoy_observations"))
    all_fc = raw_fc.unionByName(bronze.read_bronze(spark, warehouse, "raw_marine_forecasts"))
    acc, report = transform_refresh(all_obs, all_fc, stations,
                                    os.path.join(run_dir, "transform"))
    tables = [("ingest", "buoy_feed_rows", ingested), ("ingest", "forecast_rows", flat),
              ("transform", "fct_forecast_accuracy", acc)]
    counts = None
    for step, name, df in tables:
        row = df.agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(step).alias("step"), F.lit(name).alias("name"), "rows",
            F.lit("written").alias("status"))
        counts = row if counts is None else counts.unionByName(row)
    checks_rows = report.select(F.lit("check").alias("step"), F.col("test_name").alias("name"),
                                F.col("failures").alias("rows"), "status")
    return counts.unionByName(checks_rows)
