"""Bucketed sequence operators and payload dedupe against brute-force versions on small rows."""

import datetime as dt
import random

from pyspark.sql import functions as F

from seastate.operators.asof import asof_latest
from seastate.operators.sequence import running_count, with_neighbour
from seastate.plans import conditions, sites
from tests.helpers import stations


def _series(spark, n=300, seed=5):
    rnd = random.Random(seed)
    base = dt.datetime(2024, 1, 1)
    rows, seen = [], set()
    for _ in range(n):
        st = rnd.choice(["A", "B", "C"])
        # Clusters of readings with multi-day gaps in between.
        t = base + dt.timedelta(minutes=rnd.choice([rnd.randrange(0, 3000),
                                                    rnd.randrange(9000, 9400)]) * 10)
        if (st, t) in seen:
            continue
        seen.add((st, t))
        rows.append((st, t, rnd.choice([None, round(rnd.uniform(0, 6), 2)])))
    return spark.createDataFrame(rows, "station_id string, timestamp timestamp_ntz, h double"), rows


def test_with_neighbour_matches_sorted_scan(spark):
    df, rows = _series(spark)
    got = {(r["station_id"], r["timestamp"]): (r["prev_timestamp"], r["prev_h"])
           for r in with_neighbour(df, ["station_id"], "timestamp", ["h"]).collect()}
    nxt = {(r["station_id"], r["timestamp"]): (r["next_timestamp"], r["next_h"])
           for r in with_neighbour(df, ["station_id"], "timestamp", ["h"], "next").collect()}
    for st in "ABC":
        ordered = sorted((t, h) for s, t, h in rows if s == st)
        for i, (t, h) in enumerate(ordered):
            want_prev = ordered[i - 1] if i else (None, None)
            want_next = ordered[i + 1] if i + 1 < len(ordered) else (None, None)
            assert got[(st, t)] == want_prev
            assert nxt[(st, t)] == want_next


def test_running_count_matches_cumulative_sum(spark):
    df, rows = _series(spark)
    flagged = df.withColumn("f", F.col("h") > 3)
    got = {(r["station_id"], r["timestamp"]): r["n"]
           for r in running_count(flagged, ["station_id"], "timestamp", "f", "n").collect()}
    for st in "ABC":
        total = 0
        for t, h in sorted((t, h) for s, t, h in rows if s == st):
            total += int(h is not None and h > 3)
            assert got[(st, t)] == total


def test_asof_latest_matches_brute_force(spark):
    df, rows = _series(spark)
    series = df.where(F.col("h").isNotNull())
    rnd = random.Random(9)
    events = sorted({(rnd.choice("ABCD"), dt.datetime(2024, 1, 1)
                      + dt.timedelta(minutes=rnd.randrange(-600, 95000)))
                     for _ in range(200)})
    ev = spark.createDataFrame(events, "station_id string, at timestamp_ntz")
    got = {(r["station_id"], r["at"]): r["h"] for r in
           asof_latest(ev, series, ["station_id"], "at", "timestamp", ["h"]).collect()}
    assert len(got) == len(events)
    for st, at in events:
        cands = [(t, h) for s, t, h in rows if s == st and h is not None and t <= at]
        assert got[(st, at)] == (max(cands)[1] if cands else None)


def test_rolling_mean_matches_brute_force(spark):
    df, rows = _series(spark)
    cond = df.withColumnRenamed("h", "wave_height_m")
    got = {(r["station_id"], r["timestamp"]): (r["rolling_count"], r["rolling_mean_24h_m"])
           for r in conditions.rolling_wave_height_24h(cond).collect()}
    for st, t, _ in rows:
        win = [h for s, u, h in rows if s == st and t - dt.timedelta(hours=24) < u <= t
               and h is not None]
        n, mean = got[(st, t)]
        assert n == len(win)
        assert (mean is None) if not win else abs(mean - sum(win) / len(win)) < 1e-9


def test_big_wave_events_break_on_gap_and_low_reading(spark):
    t0 = dt.datetime(2024, 1, 1)
    heights = [(0, 4.5), (30, 5.0), (60, 3.9), (90, 4.2), (300, 4.4), (330, 4.1), (1000, 4.0)]
    cond = spark.createDataFrame(
        [("S", t0 + dt.timedelta(minutes=m), h) for m, h in heights],
        "station_id string, timestamp timestamp_ntz, wave_height_m double")
    got = sorted((r["event_start"], r["observations"], r["peak_wave_height_m"])
                 for r in conditions.big_wave_events(cond).collect())
    assert got == [(t0, 2, 5.0), (t0 + dt.timedelta(minutes=90), 1, 4.2),
                   (t0 + dt.timedelta(minutes=300), 2, 4.4),
                   (t0 + dt.timedelta(minutes=1000), 1, 4.0)]


def test_filled_series_interpolates_in_time(spark):
    t0 = dt.datetime(2024, 1, 1)
    hourly = spark.createDataFrame(
        [("S", t0, 1.0), ("S", t0 + dt.timedelta(hours=4), 3.0),
         ("S", t0 + dt.timedelta(hours=5), None), ("S", t0 + dt.timedelta(hours=6), 2.0)],
        "station_id string, hour timestamp_ntz, mean_wave_height_m double")
    got = sorted((r["hour"], r["wave_height_m"], r["filled"])
                 for r in conditions.hourly_series_filled(hourly).collect())
    assert [(g[1], g[2]) for g in got] == [(1.0, False), (1.5, True), (2.0, True), (2.5, True),
                                           (3.0, False), (2.5, True), (2.0, False)]


def test_nearest_location_matches_brute_force(spark):
    rnd = random.Random(4)
    locs = [(round(rnd.uniform(-80, 80), 3), round(rnd.uniform(-180, 180), 3))
            for _ in range(40)]
    sts = [(f"S{i}", round(rnd.uniform(-89, 89), 3), round(rnd.uniform(-180, 180), 3))
           for i in range(25)]
    sts.append(("EXACT", locs[0][0], locs[0][1]))
    fc = spark.createDataFrame(locs, "latitude double, longitude double")
    got = {r["station_id"]: (r["latitude"], r["longitude"], r["distance_km"])
           for r in sites.nearest_forecast_location(stations(spark, sts), fc).collect()}
    import math

    def hav(a, b, c, d):
        p1, p2 = math.radians(a), math.radians(c)
        x = (math.sin((p2 - p1) / 2) ** 2 + math.cos(p1) * math.cos(p2)
             * math.sin((math.radians(d) - math.radians(b)) / 2) ** 2)
        return 2 * 6371.0 * math.asin(min(1.0, math.sqrt(x)))

    for sid, la, lo in sts:
        want = min((hav(la, lo, a, b), a, b) for a, b in locs)
        g = got[sid]
        assert (g[0], g[1]) == (want[1], want[2]) and abs(g[2] - want[0]) < 1e-6
    assert got["EXACT"][2] == 0.0


def test_first_landed_copy_matches_brute_force(spark):
    from seastate.operators.payloads import first_landed_copy
    # Made-up payloads: repeated copies under new ids, NULL bodies, one site busy.
    rows = []
    for i in range(60):
        site = "A" if i % 3 else f"S{i % 5}"
        body = None if i % 11 == 0 else f"body-{i % 7}"
        rows.append((100 - i, site, i % 4, body))
    df = spark.createDataFrame(rows, "id long, site string, pull int, body string")
    want = {}
    for pid, site, pull, body in rows:
        key = (site, pull, body)
        want[key] = min(want.get(key, pid), pid)
    got = {(r["site"], r["pull"], r["body"]): r["id"]
           for r in first_landed_copy(df, ["site", "pull", "body"], "id").collect()}
    assert got == want
    assert first_landed_copy(df, ["site", "pull", "body"], "id").columns == [
        "id", "site", "pull", "body"]


def test_only_ids_of_repeated_payloads_are_exchanged(spark, monkeypatch):
    from seastate.operators import payloads
    monkeypatch.setattr(payloads, "SPREAD_BELOW_BYTES", 0)
    df = spark.createDataFrame([(3, "A", "x"), (1, "A", "x"), (2, "B", "x"), (4, "A", None),
                                (5, "A", None), (6, "A", "")], "id long, site string, body string")
    kept = payloads.first_landed_copy(df, ["site", "body"], "id")
    assert sorted(r["id"] for r in kept.collect()) == [1, 2, 4, 6]
    assert "hashpartitioning" not in kept._jdf.queryExecution().executedPlan().toString()
    monkeypatch.setattr(payloads, "BROADCAST_IDS", 0)
    assert sorted(r["id"] for r in payloads.first_landed_copy(df, ["site", "body"], "id").collect()) == [1, 2, 4, 6]
