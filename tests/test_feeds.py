"""Text and JSON payload parsing on small hand-written payloads."""

import datetime as dt
import json

from seastate.sources import buoy_text, forecast_json
from seastate.schemas import BUOY_FEEDS, FORECAST_PULLS

PULL = dt.datetime(2024, 1, 15, 11, 30)

MET = "\n".join([
    "#YY  MM DD hh mm WDIR WSPD GST WVHT APD MWD   PRES ATMP WTMP DEWP VIS PTDY TIDE XTRA",
    "#this line is skipped",
    "2024 01 15 10 40  270  4.0 5.0  9.9 9.9  99 1015.2 14.0 15.5   MM  MM +0.5   MM    1",
    "2024 01 15 10 10   MM   MM  MM  9.9 9.9  99     MM   MM 15.5   MM  MM   MM   MM    1",
    "2024 01 15 09 40  260  3.0 4.0  9.9 9.9  99 1015.0 13.5 15.4   MM  MM   MM   MM    1",
])
WAVE = "\n".join([
    "#YY  MM DD hh mm WVHT SwH  SwP WWH WWP SwD WWD STEEPNESS APD MWD",
    "#this line is skipped",
    "2024 01 15 11 10  1.6 1.3 13.0 0.5 4.0   W WNW   AVERAGE 7.5 275",
    "2024 01 15 10 40  1.5 1.2 12.5 0.5 4.0   W WNW     SWELL 7.4 270",
    "2024 01 15 10 10   MM 1.0 12.5 0.4 3.8  MM  MM       N/A 7.2  MM\r",
    "",
])


def feeds(spark, rows):
    return spark.createDataFrame(rows, BUOY_FEEDS)


def test_merge_takes_wave_fields_from_wave_feed(spark):
    df = feeds(spark, [(1, "46225", "txt", PULL, MET), (2, "46225", "spec", PULL, WAVE),
                       (3, "46225", "spec", PULL, WAVE)])  # landed twice
    rows = {r["timestamp"]: r for r in buoy_text.ingest_buoy_feeds(df).collect()}
    assert sorted(rows) == [dt.datetime(2024, 1, 15, 10, 10), dt.datetime(2024, 1, 15, 10, 40)]
    late, early = rows[dt.datetime(2024, 1, 15, 10, 40)], rows[dt.datetime(2024, 1, 15, 10, 10)]
    assert (late["wvht"], late["apd"], late["mwd"]) == (1.5, 7.4, 270.0)
    assert (late["wdir"], late["ptdy"], late["steepness"]) == (270.0, 0.5, "SWELL")
    assert early["wvht"] is None and early["swd"] is None and early["steepness"] is None
    assert early["wtmp"] == 15.5 and early["swh"] == 1.0


def test_rejects_report_reason_and_line(spark):
    bad = "\n".join([
        "#YY MM DD hh mm WVHT SwD", "#units",
        "2024 01 15 10 40 1.5 W",
        "2024 13 15 10 40 1.5 W",       # month 13
        "2024 02 30 10 40 1.5 W",       # 30 February
        "2024 01 15 10 40 9x.9 W",      # not a number
        "2024 01 15 10 40 1.5",         # truncated
        "   ",
    ])
    df = feeds(spark, [(7, "S", "spec", PULL, bad), (8, "S", "txt", PULL, None),
                       (9, "S", "txt", PULL + dt.timedelta(hours=1), "#YY MM DD hh mm\n#u\n\n")])
    got = sorted(((r["payload_id"], r["line_no"], r["reason"]) for r in
                  buoy_text.feed_rejects(buoy_text.parse_feed_lines(
                      buoy_text.dedupe_payloads(df))).collect()), key=repr)
    assert got == sorted([(7, 4, "bad_date"), (7, 5, "bad_date"), (7, 6, "bad_number"),
                          (7, 7, "bad_token_count"), (8, None, "empty_payload"),
                          (9, None, "empty_payload")], key=repr)


def test_row_counts_per_pull(spark):
    df = feeds(spark, [(1, "S", "txt", PULL, MET), (2, "S", "spec", PULL, WAVE),
                       (3, "T", "txt", PULL, MET)])
    payloads = buoy_text.dedupe_payloads(df)
    parsed = buoy_text.parse_feed_lines(payloads)
    got = sorted(tuple(r) for r in buoy_text.pull_row_counts(
        df.select("station_id", "pulled_at"), parsed, buoy_text.merge_feeds(parsed)).collect())
    assert got == [("S", PULL, 3, 3, 2), ("T", PULL, 3, 0, 0)]


def test_header_variants_keep_order_and_case(spark):
    df = feeds(spark, [(1, "S", "spec", PULL, WAVE), (2, "S", "spec", PULL, WAVE)])
    r = buoy_text.header_variants(df).first()
    assert r["header"][:6] == ["YY", "MM", "DD", "hh", "mm", "WVHT"] and r["payloads"] == 2


def pulls(spark, rows):
    return spark.createDataFrame(rows, FORECAST_PULLS)


def test_older_pull_without_wind_wave_arrays(spark):
    body = json.dumps({"latitude": 9.9, "hourly": {
        "time": ["2024-01-15T10:00", "2024-01-15T11:00"], "wave_height": [1.25, None],
        "wave_direction": [270, 275], "wave_period": [7.0, 7.5],
        "swell_wave_height": [1.0, 1.1], "swell_wave_period": [12.0, 12.5],
        "swell_wave_direction": [265, 270]}}, indent=2)
    out = forecast_json.ingest_forecast_pulls(pulls(spark, [(1, 32.9, -117.4, PULL, body)]))
    rows = sorted(out.collect(), key=lambda r: r["valid_time"])
    assert [r["valid_time"].hour for r in rows] == [10, 11]
    assert rows[0]["latitude"] == 32.9 and rows[0]["forecast_issued_at"] == PULL
    assert rows[1]["wave_height"] is None and rows[0]["wave_direction"] == 270.0
    assert all(r["wind_wave_height"] is None for r in rows)


def test_pull_rejects_in_order(spark):
    good = json.dumps({"hourly": {"time": ["2024-01-15T10:00"], "wave_height": [1.0]}})
    short = json.dumps({"hourly": {"time": ["2024-01-15T10:00", "2024-01-15T11:00"],
                                   "wave_height": [1.0]}})
    rows = [(1, 1.0, 2.0, PULL, None), (2, 1.0, 2.0, PULL, good[:-9]),
            (3, 1.0, 2.0, PULL, json.dumps({"error": True, "reason": "grid"})),
            (4, 1.0, 2.0, PULL, short), (5, 1.0, 2.0, PULL, good)]
    got = sorted((r["pull_id"], r["reason"])
                 for r in forecast_json.pull_rejects(pulls(spark, rows)).collect())
    assert got == [(1, "null_body"), (2, "bad_json"), (3, "no_hourly"), (4, "length_mismatch")]


def test_forecast_rows_per_pull(spark):
    good = json.dumps({"hourly": {"time": ["2024-01-15T10:00", "2024-01-15T11:00"]}})
    parsed = forecast_json.parse_pulls(pulls(spark, [(1, 1.0, 2.0, PULL, good),
                                                     (2, 1.0, 2.0, PULL, "{")]))
    got = sorted((r["pull_id"], r["rows"]) for r in
                 forecast_json.pull_row_counts(parsed).collect())
    assert got == [(1, 2), (2, 0)]
