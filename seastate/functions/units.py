"""Unit conversions with one-decimal rounding, halves away from zero."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# One metre in feet.
FEET_PER_METRE = 3.28084


def round1(x: Column) -> Column:
    """Round to one decimal, halves away from zero.

    Rounding ``x * 10`` to a whole number and dividing back matches the
    usual SQL-engine result; ``round(x, 1)`` on a double can differ in the
    last digit because it rounds the exact binary value.
    """
    return F.round(x * 10, 0) / 10


def metres_to_feet(m: Column) -> Column:
    return round1(m * FEET_PER_METRE)


def celsius_to_fahrenheit(c: Column) -> Column:
    # Keep the 9 / 5 order of operations; folding it to 1.8 changes rounding.
    return round1(c * 9 / 5 + 32)
