"""Nearest buoys and lagged correlation against brute force. All series are made up for the tests."""

import datetime as dt
import math

import numpy as np
import pytest

from helpers import stations as station_rows
from seastate.plans import upstream

HOURLY = "station_id string, hour timestamp_ntz, mean_wave_height_m double"


def distance(a, b):
    p, q = math.radians(a[1]), math.radians(b[1])
    half = math.sin((q - p) / 2) ** 2 + math.cos(p) * math.cos(q) * math.sin(math.radians(b[2] - a[2]) / 2) ** 2
    return 2 * 6371.0 * math.asin(min(1, math.sqrt(half)))


def test_nearest_stations_equal_brute_force(spark):
    rng = np.random.default_rng(1)
    places = [(f"s{i:03d}", round(float(rng.uniform(33, 34)), 3), round(float(rng.uniform(-118, -117)), 3)) for i in range(40)]
    places += [(f"p{i}", 89.9 - i, -170.0 + 90 * i) for i in range(4)] + [("e", 0.0, 179.99), ("w", 0.0, -179.99), ("far", -80.0, 3.0)]
    places += [(f"same{i}", 10.0, 10.0) for i in range(9)]
    found = {}
    for r in upstream.nearest_stations(station_rows(spark, places)).collect():
        found.setdefault(r["station_id"], []).append((r["distance_km"], r["neighbour_id"]))
    for own in places:
        wanted = sorted((distance(own, o), o[0]) for o in places if o[0] != own[0])[:3]
        assert [i for _, i in sorted(found[own[0]])] == [i for _, i in wanted]
        assert [d for d, _ in sorted(found[own[0]])] == pytest.approx([d for d, _ in wanted], abs=1e-6)
    assert upstream.nearest_stations(station_rows(spark, places[:2])).count() == 2
    assert upstream.nearest_stations(station_rows(spark, places[:1])).count() == 0


def test_lag_equals_brute_force(spark):
    rng = np.random.default_rng(2)
    hours, start = 1300, dt.datetime(2025, 12, 1)
    sea = np.convolve(rng.normal(size=hours + 60), np.ones(9) / 9, "same") + 2
    series = {"a": sea[60:], "b": sea[60 - 7 + 0:][:hours], "c": np.full(hours, 1.3), "d": rng.normal(size=hours)}
    series["b"] = np.roll(sea, -7)[60:]  # what reaches a seven hours later
    kept = {s: rng.random(hours) < 0.8 for s in series}
    kept["d"][:] = False
    kept["d"][:40] = True
    rows = [(s, start + dt.timedelta(hours=h), float(v[h]) if kept[s][h] else None) for s, v in series.items() for h in range(hours)]
    places = station_rows(spark, [(s, 30.0 + i, 0.0) for i, s in enumerate(series)])
    found = {(r["station_id"], r["neighbour_id"]): r for r in
             upstream.upstream_wave_lag(spark.createDataFrame(rows, HOURLY), places).collect()}
    assert len(found) == 12 and found["a", "b"]["lag_hours"] == 7
    for (s, o), row in found.items():
        best = (-2, None, None)
        for lag in range(49):
            at = [h for h in range(lag, hours) if kept[s][h] and kept[o][h - lag]]
            x, y = series[s][at], series[o][[h - lag for h in at]]
            if len(at) >= 48 and np.ptp(x) and np.ptp(y):
                best = max(best, (np.corrcoef(x, y)[0, 1], -lag, len(at)))
        if best[1] is None:
            assert row["lag_hours"] is row["correlation"] is row["common_hours"] is None
        else:
            assert (row["lag_hours"], row["common_hours"]) == (-best[1], best[2])
            assert row["correlation"] == pytest.approx(best[0], abs=1e-9)
