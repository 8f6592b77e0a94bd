"""Data checks: each returns its violations, and passes when there are none."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def not_null_violations(df: DataFrame, column: str) -> DataFrame:
    """Rows where ``column`` is NULL."""
    return df.where(F.col(column).isNull())


def accepted_values_violations(df: DataFrame, column: str, accepted: Sequence[str]) -> DataFrame:
    """Distinct unexpected non-NULL values of ``column`` and their row counts.

    Values compare exactly: case and surrounding white space matter.
    """
    return (df.where(F.col(column).isNotNull() & ~F.col(column).isin(*accepted))
            .groupBy(column).agg(F.count(F.lit(1)).alias("failures")))


def unique_key_violations(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Key values held by more than one row (NULLs compare equal), with counts."""
    return (df.groupBy(*keys).agg(F.count(F.lit(1)).alias("rows"))
            .where(F.col("rows") > 1))
