import datetime as dt

import pytest
from pyspark.sql import functions as F

from seastate.functions import (
    celsius_to_fahrenheit, degrees_to_compass, format_pull_stamp, hour_floor, lead_hours,
    metres_to_feet, parse_pull_stamp, utc_to_local,
)


def one(spark, expr, value, type_="timestamp_ntz"):
    df = spark.createDataFrame([(value,)], f"x {type_}")
    return df.select(expr(F.col("x")).alias("y")).first()["y"]


@pytest.mark.parametrize("utc,local", [
    ("2024-03-10 09:59:00", "2024-03-10 01:59:00"),
    ("2024-03-10 10:00:00", "2024-03-10 03:00:00"),
    ("2024-11-03 08:30:00", "2024-11-03 01:30:00"),
    ("2024-11-03 09:30:00", "2024-11-03 01:30:00"),
])
def test_local_time_follows_daylight_saving(spark, utc, local):
    got = one(spark, utc_to_local, dt.datetime.fromisoformat(utc))
    assert got == dt.datetime.fromisoformat(local)


@pytest.mark.parametrize("issued,valid,hours", [
    ("2024-01-01 10:59:00", "2024-01-01 11:00:00", 1),
    ("2024-01-01 10:30:00", "2024-01-01 10:00:00", 0),
    ("2024-01-01 10:30:00", "2024-01-01 08:00:00", -2),
    ("2024-01-01 10:30:00", "2024-01-02 10:00:00", 24),
    # Crosses the spring-forward hour of the session zone; UTC has no gap.
    ("2024-03-10 01:30:00", "2024-03-10 03:00:00", 2),
])
def test_lead_hours_counts_hour_boundaries(spark, issued, valid, hours):
    df = spark.createDataFrame([(dt.datetime.fromisoformat(issued),
                                 dt.datetime.fromisoformat(valid))],
                               "a timestamp_ntz, b timestamp_ntz")
    assert df.select(lead_hours("a", "b")).first()[0] == hours


def test_hour_floor_ignores_session_zone(spark):
    got = one(spark, hour_floor, dt.datetime(2024, 3, 10, 2, 30))
    assert got == dt.datetime(2024, 3, 10, 2, 0)


@pytest.mark.parametrize("m,ft", [(1.0, 3.3), (1.5, 4.9), (None, None)])
def test_metres_to_feet(spark, m, ft):
    assert one(spark, metres_to_feet, m, "double") == ft


@pytest.mark.parametrize("c,f", [(15.5, 59.9), (-32.25, -26.1), (None, None)])
def test_celsius_to_fahrenheit_rounds_half_away_from_zero(spark, c, f):
    assert one(spark, celsius_to_fahrenheit, c, "double") == f


@pytest.mark.parametrize("deg,label", [
    (0.0, "N"), (11.249999999999998, "N"), (11.25, "NNE"), (180.0, "S"), (348.74, "NNW"),
    (348.75, "N"), (360.0, "N"), (-90.0, "N"), (450.0, "N"), (None, None),
    (33.75, "NE"), (326.25, "NNW"), (326.2499, "NW"),
])
def test_compass_labels(spark, deg, label):
    assert one(spark, degrees_to_compass, deg, "double") == label


def test_pull_stamp_round_trip(spark):
    t = dt.datetime(2024, 1, 15, 11, 30, 5)
    df = spark.createDataFrame([(t,)], "t timestamp_ntz")
    stamp = df.select(format_pull_stamp("t").alias("s")).first()["s"]
    assert stamp == "20240115T113005Z"
    back = spark.createDataFrame([(stamp,), ("2024131T000000Z",), ("20241301T000000Z",)],
                                 "s string").select(parse_pull_stamp("s").alias("t"))
    assert [r["t"] for r in back.collect()] == [t, None, None]
