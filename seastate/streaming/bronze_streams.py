"""Continuous jobs over a stream of bronze observation rows.

Bronze rows may arrive in any order and arbitrarily late, and a late row
must still replace an older version. Event-time watermarks would drop such
rows, so none is used: latest-wins state lives in stored silver
tables merged per micro-batch (``foreachBatch``), and the merge is
idempotent, so a batch replayed after a failure changes nothing.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from seastate.functions import hour_floor
from seastate.plans import accuracy, marts
from seastate.schemas import OBSERVATION_MEASURES, RAW_BUOY_OBSERVATIONS
from seastate.streaming.dated import DatedTable
from seastate.streaming.upsert import observation_store


def _bronze_stream(spark: SparkSession, landing: str, files_per_batch: int | None):
    reader = spark.readStream.schema(RAW_BUOY_OBSERVATIONS)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(landing)


def _run(stream: DataFrame, handler, checkpoint: str) -> None:
    query = (stream.writeStream.foreachBatch(handler)
             .option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()


def stream_latest_observations(spark: SparkSession, landing: str, state_dir: str,
                               files_per_batch: int | None = None) -> DataFrame:
    """Merge newly landed bronze rows into stored silver; return the stored silver."""
    store = observation_store(spark, os.path.join(state_dir, "silver"))
    _run(_bronze_stream(spark, landing, files_per_batch),
         lambda batch, _id: store.merge(batch), os.path.join(state_dir, "_checkpoint"))
    return store.read_silver()


HOURLY_STATS = T.StructType([
    T.StructField("station_id", T.StringType()), T.StructField("hour", T.TimestampNTZType()),
    T.StructField("rows_loaded", T.LongType()), T.StructField("distinct_times", T.LongType()),
    T.StructField("last_loaded_at", T.TimestampNTZType()),
])


#: How often one micro-batch holds each observation time.
LOADED_TIMES = ("station_id string, timestamp timestamp_ntz, rows bigint, last_loaded_at timestamp_ntz, "
                "batch bigint, _date string")


def stream_hourly_load_stats(spark: SparkSession, landing: str, state_dir: str,
                             files_per_batch: int | None = None) -> DataFrame:
    """Rows, distinct times and latest load per station and UTC hour, kept current.

    Each micro-batch stores how often it holds every observation time in a
    folder of its own, so a replayed batch replaces its counts. The statistics
    of the dates that it touches are then summed over all batches and replace
    the stored ones. No state stays in the executors, whose number of partitions
    would be fixed by the first run, however much is loaded later.
    """
    times_path = os.path.join(state_dir, "times")
    table = DatedTable(spark, os.path.join(state_dir, "stats"), HOURLY_STATS,
                           lambda df: F.col("hour").cast("date"))

    def upsert(batch: DataFrame, batch_id: int) -> None:
        (batch.where(F.col("timestamp").isNotNull()).groupBy("station_id", "timestamp")
         .agg(F.count(F.lit(1)).alias("rows"), F.max("_loaded_at").alias("last_loaded_at"))
         .withColumn("_date", F.col("timestamp").cast("date").cast("string")).hint("rebalance", "_date")
         .write.mode("overwrite").partitionBy("_date").parquet(os.path.join(times_path, f"batch={batch_id:012d}")))
        times = spark.read.schema(LOADED_TIMES).parquet(times_path)
        dates = [r[0] for r in times.where(F.col("batch") == batch_id).select("_date").distinct().collect()]
        if dates:
            table.replace(times.where(F.col("_date").isin(dates))
                          .groupBy("station_id", hour_floor("timestamp").alias("hour"))
                          .agg(F.sum("rows").alias("rows_loaded"), F.count_distinct("timestamp").alias("distinct_times"),
                               F.max("last_loaded_at").alias("last_loaded_at")), dates)

    _run(_bronze_stream(spark, landing, files_per_batch), upsert, os.path.join(state_dir, "_times_checkpoint"))
    return table.read()


#: Measures that forecasts are compared with.
COMPARED_MEASURES = ("wvht", "swh")


def stream_forecast_accuracy(spark: SparkSession, landing: str, forecasts: DataFrame,
                             stations: DataFrame, state_dir: str,
                             files_per_batch: int | None = None) -> DataFrame:
    """Accuracy pairs kept current as observation versions stream in.

    Per micro-batch: merge the rows into stored silver, which holds only the
    measures that forecasts are compared with, then work out all pairs of the
    dates that the batch touched. These dates are written anew anyway, so
    nothing has to be matched with their previous pairs, and superseded versions
    leave no pair behind.
    """
    store = observation_store(spark, os.path.join(state_dir, "silver"), COMPARED_MEASURES)
    others = {m: F.lit(None).cast("double") for m in OBSERVATION_MEASURES if m not in COMPARED_MEASURES}
    pairs_table = DatedTable(spark, os.path.join(state_dir, "pairs"),
                                 _pairs_schema(spark, forecasts, stations),
                                 lambda df: F.col("observed_at").cast("date"))

    def handle(batch: DataFrame, _id: int) -> None:
        dates = store.merge(batch)
        # A filter on a key column, so other days' forecasts are dropped before versions are compared.
        same_days = forecasts.where(F.col("valid_time").cast("date").cast("string").isin(dates))
        observed = marts.surf_conditions(store.read_silver(dates).withColumns(others))
        pairs_table.replace(accuracy.forecast_accuracy_by_site(same_days, observed, stations), dates)

    _run(_bronze_stream(spark, landing, files_per_batch), handle,
         os.path.join(state_dir, "_checkpoint"))
    return pairs_table.read()


def _pairs_schema(spark: SparkSession, forecasts: DataFrame, stations: DataFrame):
    empty_obs = spark.createDataFrame([], RAW_BUOY_OBSERVATIONS)
    return accuracy.forecast_accuracy_by_site(
        forecasts, marts.surf_conditions(empty_obs), stations).schema
