"""Read the project's Parquet tables with their declared schemas."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from seastate.schemas import TABLE_SCHEMAS


def table_path(data_dir: str, name: str) -> str:
    """Location of table ``name`` under ``data_dir``."""
    return os.path.join(data_dir, f"{name}.parquet")


#: Bytes of Parquet that one task reads, at most, but for a larger row group.
SPLIT_BYTES = 8 << 20
#: Bytes that one task gets from a shuffle, as far as there are partitions enough.
SHUFFLE_BYTES = 16 << 20


def bound_splits(spark: SparkSession) -> None:
    """Make tasks read ``SPLIT_BYTES`` or ``SHUFFLE_BYTES`` at once, unless the session sets limits of its own.

    Bronze repeats itself, so Parquet packs a row into 5 to 20 bytes, but sorting it takes
    over 300. Of Spark's usual 128 MB, a task that looks for the latest versions would
    have to sort gigabytes of rows. Shuffled keys are packed as well: to find repeated ones,
    a task takes about fifteen times the memory of what it reads.
    """
    for name, most in (("spark.sql.files.maxPartitionBytes", SPLIT_BYTES),
                       ("spark.sql.adaptive.advisoryPartitionSizeInBytes", SHUFFLE_BYTES)):
        if spark.conf.get(name, None) is None:
            spark.conf.set(name, f"{most}b")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Scan one table; a declared schema is applied so nothing is inferred.

    Column pruning and filter pushdown reach the Parquet scan because every
    downstream step is expressed as DataFrame operations on this scan.
    """
    reader = spark.read
    schema = TABLE_SCHEMAS.get(name)
    if schema is not None:
        bound_splits(spark)
        reader = reader.schema(schema)
    return reader.parquet(table_path(data_dir, name))
