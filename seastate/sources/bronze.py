"""Append-only bronze tables stored as Parquet folders.

Appends never rewrite existing files: each write adds new files under the
table folder and commits them atomically through Spark's output committer,
so a failed load leaves no partial rows and reloading the same input simply
appends it again (the silver layer's latest-wins rule absorbs repeats).
"""

from __future__ import annotations

import os

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from seastate.schemas import RAW_BUOY_OBSERVATIONS, RAW_MARINE_FORECASTS
from seastate.sources.tables import bound_splits

BRONZE_TABLES = {"raw_buoy_observations": RAW_BUOY_OBSERVATIONS,
                 "raw_marine_forecasts": RAW_MARINE_FORECASTS}


def bronze_path(warehouse: str, table: str) -> str:
    return os.path.join(warehouse, table)


def ensure_bronze_table(spark: SparkSession, warehouse: str, table: str) -> str:
    """Create the table folder with its schema if it does not exist yet."""
    path = bronze_path(warehouse, table)
    try:
        spark.read.schema(BRONZE_TABLES[table]).parquet(path)
    except AnalysisException:
        (spark.createDataFrame([], BRONZE_TABLES[table])
         .write.mode("ignore").parquet(path))
    return path


def append_bronze(df: DataFrame, warehouse: str, table: str) -> str:
    """Append ``df`` (already in bronze layout) to ``table``, creating it if needed."""
    spark = df.sparkSession
    path = ensure_bronze_table(spark, warehouse, table)
    cols = [F.col(f.name).cast(f.dataType) for f in BRONZE_TABLES[table].fields]
    df.select(*cols).write.mode("append").parquet(path)
    return path


def read_bronze(spark: SparkSession, warehouse: str, table: str) -> DataFrame:
    """All rows of ``table``, whichever kind of load appended them."""
    return read_bronze_folder(spark, bronze_path(warehouse, table), BRONZE_TABLES[table])


def read_bronze_folder(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Rows of a bronze table's folder.

    Batch loads add files to the folder itself, incremental ones add a folder
    each. Read as partitions, such folders would hide the files beside them.
    """
    bound_splits(spark)
    return spark.read.schema(schema).option("recursiveFileLookup", "true").parquet(path)
