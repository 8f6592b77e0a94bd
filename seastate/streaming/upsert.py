"""Keep stored silver tables current by merging new bronze rows, latest load winning."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from seastate.operators.latest import latest_per_key
from seastate.schemas import (
    FORECAST_KEY, LOAD_ORDER, OBSERVATION_KEY, OBSERVATION_MEASURES, RAW_BUOY_OBSERVATIONS, RAW_MARINE_FORECASTS,
)
from seastate.streaming.dated import DatedTable


def merge_latest(stored: DataFrame, batch: DataFrame, keys: Sequence[str],
                 order: Sequence[str] = LOAD_ORDER) -> DataFrame:
    """The latest version per key over stored and incoming rows.

    Stored rows keep their ordering columns, so the merge is associative
    and idempotent: merging a batch twice, or batches in any order, gives
    the same table as one pass over everything.
    """
    cols = stored.columns
    return latest_per_key(stored.unionByName(batch.select(*cols)), keys, order, cols)


class SilverStore:
    """A stored silver table with its load-order columns, merged batch by batch.

    The table is partitioned by the date of its time key, which is part of
    the key, so every version of a key lives in one partition and a merge
    rewrites only the dates its batch touches.
    """

    def __init__(self, spark: SparkSession, path: str, schema: T.StructType,
                 keys: Sequence[str], date_column: str):
        self.keys = tuple(keys)
        self.table = DatedTable(spark, path, schema,
                                    lambda df: F.col(date_column).cast("date"))

    def merge(self, batch: DataFrame) -> list[str]:
        """Merge one batch of bronze rows and return the dates it touched.

        The stored table changes only if the merge succeeds.
        """
        parts = self.table.dates_of(batch)
        merged = merge_latest(self.table.read(parts), batch, self.keys)
        self.table.replace(merged, parts)
        return parts

    def read_silver(self, parts: list[str] | None = None) -> DataFrame:
        """The stored table (or some dates) without the load-order columns."""
        data = [c for c in self.table.schema.fieldNames() if c not in LOAD_ORDER]
        return self.table.read(parts).select(*data)


def observation_store(spark: SparkSession, path: str, measures: Sequence[str] = OBSERVATION_MEASURES) -> SilverStore:
    """Silver observations keyed by (station_id, timestamp), with the given measures."""
    kept = {*OBSERVATION_KEY, *measures, *LOAD_ORDER}
    schema = T.StructType([f for f in RAW_BUOY_OBSERVATIONS.fields if f.name in kept])
    return SilverStore(spark, path, schema, OBSERVATION_KEY, "timestamp")


def forecast_store(spark: SparkSession, path: str) -> SilverStore:
    """Silver forecasts keyed by location, issue time and valid hour."""
    return SilverStore(spark, path, RAW_MARINE_FORECASTS, FORECAST_KEY, "valid_time")
