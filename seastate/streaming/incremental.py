"""Load snapshot files into bronze as they land, exactly once across restarts.

A file-stream source lists the landing folder and records in its checkpoint
which files each micro-batch took, so a restarted job never rereads a
loaded file and never skips one. Only file paths flow through the stream;
each micro-batch then reads its own files by footer layout (tolerating type
drift between pulls), stamps them with the batch's load time and overwrites
its own ``load_batch=<id>`` folder of the bronze table, so a batch replayed
after a failure replaces its rows instead of adding them twice.
"""

from __future__ import annotations

import datetime as dt
import os
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from seastate.schemas import RAW_BUOY_OBSERVATIONS, RAW_MARINE_FORECASTS
from seastate.sources import snapshots
from seastate.sources.bronze import read_bronze_folder


# Schema of Spark's binary-file source; only ``path`` is read, so file
# contents are never loaded by the listing stream.
BINARY_FILE_SCHEMA = ("path string, modificationTime timestamp, length bigint, "
                      "content binary")


def _load_time() -> str:
    return dt.datetime.now(dt.timezone.utc).strftime("%Y-%m-%d %H:%M:%S.%f")


#: Snapshot files are small and many. By Spark's defaults a task gets only a few of
#: them, and one task looks up each file, so that starting tasks takes most of the time.
#: The split size counts files here, about 500 a task, so it doesn't follow the one for tables.
SMALL_FILES = {"spark.sql.files.openCostInBytes": "256k",
               "spark.sql.files.maxPartitionBytes": "128m",
               "spark.sql.sources.parallelPartitionDiscovery.parallelism": "64"}


@contextmanager
def _many_files_a_task(spark: SparkSession) -> Iterator[None]:
    """The session has the settings ``SMALL_FILES`` in this block, and its own again afterwards."""
    before = {name: spark.conf.get(name, None) for name in SMALL_FILES}
    for name, value in SMALL_FILES.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in before.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def _run(spark: SparkSession, landing: str, glob: str, table_path: str, checkpoint: str,
         to_bronze, files_per_batch: int | None) -> None:
    files = (spark.readStream.format("binaryFile").schema(BINARY_FILE_SCHEMA)
             .option("pathGlobFilter", glob))
    if files_per_batch:
        files = files.option("maxFilesPerTrigger", files_per_batch)
    paths = files.load(landing).select("path")

    def load_batch(batch: DataFrame, batch_id: int) -> None:
        rows = to_bronze(batch, _load_time())
        rows.write.mode("overwrite").parquet(
            os.path.join(table_path, f"load_batch={batch_id:012d}"))

    with _many_files_a_task(spark):
        query = (paths.writeStream.foreachBatch(load_batch)
                 .option("checkpointLocation", checkpoint)
                 .trigger(availableNow=True).start())
        query.awaitTermination()


def load_observation_snapshots_incrementally(spark: SparkSession, landing: str,
                                             table_path: str, checkpoint: str,
                                             files_per_batch: int | None = None) -> None:
    """Append every ``buoy_*.parquet`` file not loaded before to bronze, then stop."""
    def to_bronze(batch: DataFrame, load_time: str) -> DataFrame:
        snap = snapshots.read_snapshot_paths(spark, batch, snapshots.OBSERVATION_FILE_LAYOUT)
        return snapshots.observation_bronze_rows(snap, load_time)

    _run(spark, landing, snapshots.OBSERVATION_SNAPSHOT_GLOB, table_path, checkpoint,
         to_bronze, files_per_batch)


def load_forecast_snapshots_incrementally(spark: SparkSession, landing: str,
                                          table_path: str, checkpoint: str,
                                          files_per_batch: int | None = None) -> None:
    """Append every ``marine_*.parquet`` file not loaded before to bronze, then stop."""
    def to_bronze(batch: DataFrame, load_time: str) -> DataFrame:
        snap = snapshots.read_snapshot_paths(spark, batch, snapshots.FORECAST_FILE_LAYOUT)
        return snapshots.forecast_bronze_rows(snap, load_time)

    _run(spark, landing, snapshots.FORECAST_SNAPSHOT_GLOB, table_path, checkpoint,
         to_bronze, files_per_batch)


def read_incremental_bronze(spark: SparkSession, table_path: str, kind: str) -> DataFrame:
    """The bronze rows loaded so far, by incremental and by batch loads."""
    schema = RAW_BUOY_OBSERVATIONS if kind == "observations" else RAW_MARINE_FORECASTS
    try:
        return read_bronze_folder(spark, table_path, schema)
    except AnalysisException:
        return spark.createDataFrame([], schema)
