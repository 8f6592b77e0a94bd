"""Per-pull snapshot files: write them, scan them, and load them into bronze.

Two layouts are read. Snapshots this package writes carry station and pull
time as columns and have fixed types. Landed snapshot files from single-pull
fetchers carry station and pull time only in the file name
(``buoy_<station>_<stamp>.parquet``, ``marine_<stamp>.parquet``) and their
column types drift between files (a column can be integer in one pull and
double in the next). Spark cannot read such files under one schema, so tasks
open each file with its own types and cast its columns to the bronze types.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.fs as pafs
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from seastate.functions import instant_to_utc_ntz, month_start, parse_pull_stamp
from seastate.schemas import (
    BUOY_SNAPSHOTS, FEED_FIELD_TO_COLUMN, FORECAST_SNAPSHOTS, FORECAST_VARIABLES,
    INGESTED_OBSERVATIONS, RAW_BUOY_OBSERVATIONS,
)

OBSERVATION_SNAPSHOT_GLOB = "buoy_*.parquet"
FORECAST_SNAPSHOT_GLOB = "marine_*.parquet"

#: Rows of a file held in memory at once.
BATCH_ROWS = 50_000


def _file_rows(batches: Iterator[pa.RecordBatch], target: pa.Schema) -> Iterator[pa.RecordBatch]:
    """Rows of the listed files in the types of ``target``, whose last two columns
    are the file's name and the row's position in it."""
    wanted = target.names[:-2]
    for path in (p for batch in batches for p in batch.column(0).to_pylist()):
        fs, inner = pafs.FileSystem.from_uri(path)
        with fs.open_input_file(inner) as source:
            file = pq.ParquetFile(source)
            held = set(file.schema_arrow.names)
            present = [c for c in wanted if c in held]
            row = 0
            for rows in file.iter_batches(BATCH_ROWS, columns=present):
                n = rows.num_rows
                cols = [rows.column(c).cast(target.field(c).type, safe=False) if c in present
                        else pa.nulls(n, target.field(c).type) for c in wanted]
                names = pa.array([os.path.basename(inner)] * n, pa.string())
                yield pa.record_batch([*cols, names, pa.array(range(row, row + n), pa.int64())],
                                      schema=target)
                row += n


def read_snapshot_files(spark: SparkSession, folder: str, glob: str,
                        target: T.StructType) -> DataFrame:
    """All rows of the snapshot files in ``folder`` matching ``glob``, conformed
    to ``target`` (see ``read_snapshot_paths``). No matching file gives zero rows."""
    files = (spark.read.format("binaryFile").option("pathGlobFilter", glob)
             .load(folder).select("path"))
    return read_snapshot_paths(spark, files, target)


def read_snapshot_paths(spark: SparkSession, files: DataFrame,
                        target: T.StructType) -> DataFrame:
    """All rows of the snapshot files listed in ``files.path``, conformed to ``target``.

    Columns absent from a file are NULL, extra ones are dropped, and each
    file's own types are cast to ``target``'s; times without a zone are UTC.
    ``_source_file`` is the file name and ``_source_row`` the row's position in
    its file. Each task reads the files of its own partition of ``files``, one
    after the other, so the driver never gathers their paths.
    """
    schema = T.StructType([*target.fields, T.StructField("_source_file", T.StringType()),
                           T.StructField("_source_row", T.LongType())])
    arrow = to_arrow_schema(schema)
    return files.select("path").mapInArrow(lambda batches: _file_rows(batches, arrow), schema)


def rows_with_file_position(landed: DataFrame, loaded: DataFrame | None = None) -> DataFrame:
    """Landed snapshot rows held in a table with a ``source_file`` column:
    add ``_source_file`` and ``_source_row``, the row's position in its file.

    Positions follow the table's own storage order, read from the scan's
    file path and row index; the window is per source file, which is one
    pull and so bounded in size. Files named in ``loaded._source_file`` are
    passed over before any row is numbered.
    """
    order = Window.partitionBy("source_file").orderBy("_scan_file", "_scan_row")
    placed = (landed.withColumn("_scan_file", F.col("_metadata.file_path"))
              .withColumn("_scan_row", F.col("_metadata.row_index")))
    if loaded is not None:
        placed = placed.join(loaded, F.col("source_file") == loaded["_source_file"], "left_anti")
    return (placed.withColumn("_source_row", F.row_number().over(order) - 1)
            .withColumn("_source_file", F.col("source_file"))
            .drop("_scan_file", "_scan_row"))


def observation_bronze_rows(snap: DataFrame, load_time) -> DataFrame:
    """Merged observation snapshot rows as bronze rows stamped with ``load_time``.

    The station is the second ``_``-separated token of the file name; the
    zone-aware snapshot time becomes naive UTC; feed-case names become
    bronze names and numbers become doubles; unknown columns such as DPD drop.
    """
    present = set(snap.columns)
    measure_types = {f.name: f.dataType for f in RAW_BUOY_OBSERVATIONS.fields}
    cols = []
    for field, column in FEED_FIELD_TO_COLUMN.items():
        src = F.col(f"`{field}`") if field in present else F.lit(None)
        cols.append(src.cast(measure_types[column]).alias(column))
    return snap.select(
        F.split_part(F.col("_source_file"), F.lit("_"), F.lit(2)).alias("station_id"),
        instant_to_utc_ntz("timestamp").alias("timestamp"), *cols,
        F.lit(load_time).cast("timestamp_ntz").alias("_loaded_at"),
        "_source_file", F.col("_source_row").cast("bigint").alias("_source_row"))


def forecast_bronze_rows(snap: DataFrame, load_time) -> DataFrame:
    """Forecast snapshot rows as bronze rows: issue time from the file-name stamp."""
    present = set(snap.columns)
    stamp = F.regexp_extract(F.col("_source_file"), r"_(\d{8}T\d{6}Z)\.parquet$", 1)
    return snap.select(
        "latitude", "longitude", parse_pull_stamp(stamp).alias("forecast_issued_at"),
        instant_to_utc_ntz("timestamp").alias("valid_time"),
        *[(F.col(v) if v in present else F.lit(None)).cast("double").alias(v)
          for v in FORECAST_VARIABLES],
        F.lit(load_time).cast("timestamp_ntz").alias("_loaded_at"),
        "_source_file", F.col("_source_row").cast("bigint").alias("_source_row"))


# Column layout of a landed snapshot file (station and pull time are in its name).
OBSERVATION_FILE_LAYOUT = T.StructType(
    [f for f in BUOY_SNAPSHOTS.fields if f.name != "source_file"])
FORECAST_FILE_LAYOUT = T.StructType(
    [f for f in FORECAST_SNAPSHOTS.fields if f.name != "source_file"])


def read_observation_snapshot_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Landed ``buoy_*.parquet`` files, conformed to the snapshot layout."""
    return read_snapshot_files(spark, folder, OBSERVATION_SNAPSHOT_GLOB,
                               OBSERVATION_FILE_LAYOUT)


def read_forecast_snapshot_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Landed ``marine_*.parquet`` files, conformed to the snapshot layout."""
    return read_snapshot_files(spark, folder, FORECAST_SNAPSHOT_GLOB, FORECAST_FILE_LAYOUT)


# --- Snapshots written by this package's own ingest --------------------------------

def write_observation_snapshots(ingested: DataFrame, folder: str) -> None:
    """Append parsed observation rows as snapshots, one partition per pull month.

    Each pull's rows carry ``station_id`` and ``pulled_at`` as columns and are
    written contiguously (sorted within each file); types are fixed by the
    ingest schema, so later scans never meet drift. Month folders keep files
    large (a pull is only a few hundred rows) while still pruning by time;
    ``REBALANCE`` groups a month's rows into few files and lets AQE split a
    busy month over several tasks.
    """
    cols = [F.col(f.name).cast(f.dataType) for f in INGESTED_OBSERVATIONS.fields]
    (ingested.select(*cols).withColumn("pull_month", month_start("pulled_at"))
     .hint("rebalance", "pull_month")
     .sortWithinPartitions("station_id", "pulled_at", "timestamp")
     .write.mode("append").partitionBy("pull_month").parquet(folder))


def write_forecast_snapshots(flat: DataFrame, folder: str) -> None:
    """Append flattened forecast rows as snapshots, one partition per issue month."""
    (flat.withColumn("issue_month", month_start("forecast_issued_at"))
     .hint("rebalance", "issue_month")
     .sortWithinPartitions("latitude", "longitude", "forecast_issued_at", "valid_time")
     .write.mode("append").partitionBy("issue_month").parquet(folder))


def read_observation_snapshots(spark: SparkSession, folder: str) -> DataFrame:
    """Snapshots written by ``write_observation_snapshots``."""
    return spark.read.schema(INGESTED_OBSERVATIONS).parquet(folder)


def snapshot_folder(base: str, kind: str) -> str:
    return os.path.join(base, f"{kind}_snapshots")
