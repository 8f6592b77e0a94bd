"""Aggregates whose results do not depend on row order or partitioning.

Floating-point sums change in the last bits with the order rows are added
in, so a mean over a shuffled group is not reproducible. Casting each value
to a wide decimal first makes every partial sum exact, hence the same on any
partitioning; the final division happens once, in double.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Wide enough for sums of many metre-scale values; 15 fraction digits keep
# every double error to well below a nanometre.
EXACT_SUM_TYPE = "decimal(38,15)"


def exact_sum(x: Column) -> Column:
    """Order-independent sum of a double column, returned as double."""
    return F.sum(x.cast(EXACT_SUM_TYPE)).cast("double")


def exact_mean(x: Column) -> Column:
    """Order-independent mean of the non-NULL values of a double column."""
    return exact_sum(x) / F.count(x)


def error_summary(error: Column, abs_error: Column) -> list[Column]:
    """pairs, bias_m, mae_m and rmse_m over rows where the error is known."""
    return [
        F.count(F.lit(1)).alias("pairs"),
        exact_mean(error).alias("bias_m"),
        exact_mean(abs_error).alias("mae_m"),
        F.sqrt(exact_mean(error * error)).alias("rmse_m"),
    ]
