"""Properties: results independent of partitioning; scalar rules on generated values."""

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from seastate.functions import COMPASS_POINTS, degrees_to_compass, metres_to_feet
from seastate.plans import accuracy
from seastate.sources.tables import read_table
from seastate import jobs


def test_error_summary_is_identical_on_any_partitioning(spark, small_dir):
    pairs = jobs.accuracy_pairs(spark, small_dir).cache()
    one = accuracy.error_by_lead_time(pairs.coalesce(1)).orderBy("lead_time_hours").collect()
    many = accuracy.error_by_lead_time(pairs.repartition(37, "observed_at")) \
        .orderBy("lead_time_hours").collect()
    assert one == many  # exact equality, not approximate


def _wedge(d: float) -> str:
    # The rule as stated: wedges of 22.5 degrees, closed below, N elsewhere.
    for i, label in enumerate(COMPASS_POINTS[1:], start=1):
        lo = 11.25 + (i - 1) * 22.5
        if lo <= d < lo + 22.5:
            return label
    return "N"


@settings(max_examples=1, deadline=None)
@given(st.lists(st.floats(min_value=-720, max_value=720, allow_nan=False), min_size=200,
                max_size=200))
def test_compass_matches_wedge_rule(spark, values):
    edges = [11.25 + 22.5 * i for i in range(16)]
    import math

    values = values + edges + [math.nextafter(e, -1e9) for e in edges]
    df = spark.createDataFrame([(v,) for v in values], "d double")
    got = [r[0] for r in df.select(degrees_to_compass("d")).collect()]
    assert got == [_wedge(v) for v in values]


@settings(max_examples=1, deadline=None)
@given(st.lists(st.integers(min_value=-2000, max_value=2000), min_size=200, max_size=200))
def test_feet_round_half_away_from_zero(spark, cents):
    from decimal import ROUND_HALF_UP, Decimal

    df = spark.createDataFrame([(c / 100,) for c in cents], "m double")
    got = [r[0] for r in df.select(metres_to_feet(F.col("m"))).collect()]
    for c, g in zip(cents, got):
        exact = Decimal(c) / 100 * Decimal("3.28084")
        want = float(exact.quantize(Decimal("0.1"), rounding=ROUND_HALF_UP))
        # Within 1e-9 of a half either rounding is acceptable.
        frac = abs(exact * 10 - int(exact * 10))
        assert g == want or abs(frac - Decimal("0.5")) < Decimal("1e-8")


def test_reading_with_declared_schema_matches_file(spark, small_dir):
    df = read_table(spark, small_dir, "raw_buoy_observations")
    assert df.count() == spark.read.parquet(f"{small_dir}/raw_buoy_observations.parquet").count()
