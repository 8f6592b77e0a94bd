"""A stored table that is kept current by replacing whole dates.

The table is plain Parquet, partitioned by a date of its rows. A change is
worked out in full and checkpointed first; only then does Spark's dynamic
partition overwrite put the new dates in the place of the old ones. So a change
that fails while it is computed leaves the table as it was, and one costs the
dates that it touches, not the whole table. Should the cluster stop while the
dates are being put in place, rebuild these dates from bronze.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from seastate.storage import cut_lineage

_NO_DATE = "none"


class DatedTable:
    """Rows of ``schema`` at ``path``; ``date_of`` gives the date of a DataFrame's rows."""

    def __init__(self, spark: SparkSession, path: str, schema: T.StructType, date_of: Callable[[DataFrame], Column]):
        self.spark, self.path, self.schema, self.date_of = spark, path, schema, date_of

    def _date(self, df: DataFrame) -> Column:
        return F.coalesce(self.date_of(df).cast("string"), F.lit(_NO_DATE))

    def dates_of(self, batch: DataFrame) -> list[str]:
        """Distinct dates of ``batch``."""
        return [r[0] for r in batch.select(self._date(batch)).distinct().collect()]

    def read(self, dates: list[str] | None = None) -> DataFrame:
        """The stored rows, or those of the given dates."""
        # Declaring the date as a string stops Spark inferring its type from folder names.
        stored = T.StructType([*self.schema.fields, T.StructField("_live", T.BooleanType()),
                               T.StructField("_date", T.StringType())])
        try:
            rows = self.spark.read.schema(stored).parquet(self.path)
        except AnalysisException:
            return self.spark.createDataFrame([], self.schema)
        if dates is not None:
            rows = rows.where(F.col("_date").isin(dates))
        return rows.where("_live").select(*self.schema.names)

    def replace(self, rows: DataFrame, dates: list[str]) -> None:
        """Put ``rows``, which belong to ``dates``, in the place of what these dates held.

        Every date also gets one row that readers pass over, so that a date
        without any rows left is overwritten too.
        """
        own = rows.select(*[F.col(f.name).cast(f.dataType) for f in self.schema.fields],
                          F.lit(True).alias("_live"), self._date(rows).alias("_date"))
        marks = self.spark.createDataFrame([(False, d) for d in dates], "_live boolean, _date string")
        # REBALANCE keeps a small date's rows together and lets AQE split a large one.
        whole = cut_lineage(own.unionByName(marks, allowMissingColumns=True).hint("rebalance", "_date"))
        (whole.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("_date").parquet(self.path))
