"""Outlook, verification, version history and the recurring load on small rows made for the tests."""

import datetime as dt
import os

import numpy as np
import pytest

from helpers import fc_row, obs_row, raw_fc, raw_obs, rows_of, stations, ts
from seastate import jobs
from seastate.plans import conditions, history, marts, outlook, recurring, silver, verification
from seastate.schemas import BUOY_SNAPSHOTS, FORECAST_SNAPSHOTS
from seastate.sources import bronze

LOADED = "2026-01-01"


def mart(spark, rows):
    return marts.surf_conditions(silver.latest_observations(raw_obs(spark, rows)))


def test_preview_shows_the_newest_versions(spark):
    rows = [obs_row("b", "2025-01-02", "2025-02-01", wvht=1.0), obs_row("b", "2025-01-02", "2025-02-02", wvht=2.0),
            obs_row("a", "2025-01-02", LOADED, wvht=3.0), obs_row("a", None, LOADED), obs_row("a", "2025-01-01", LOADED)]
    newest = marts.observation_preview(raw_obs(spark, rows)).collect()
    assert [(r["station_id"], r["timestamp"], r["wvht"]) for r in newest] == [
        ("a", ts("2025-01-02"), 3.0), ("b", ts("2025-01-02"), 2.0), ("a", ts("2025-01-01"), None), ("a", None, None)]
    assert marts.observation_preview(raw_obs(spark, rows), 2).count() == 2


def test_history_gives_back_every_past_state(spark):
    when = "2025-01-01"
    versions = [("2025-01-02", 1.0), ("2025-01-03", 1.0), ("2025-01-04", None), ("2025-01-05", 1.0)]
    rows = [obs_row("a", when, loaded, wvht=height) for loaded, height in versions]
    rows += [rows[0], obs_row("a", when, "2025-01-05", source="e", wvht=7.0), obs_row("a", None, "2025-01-03", wvht=2.0)]
    bronze_rows = raw_obs(spark, rows)
    found = history.observation_history(bronze_rows)
    assert [(r["valid_from"], r["valid_to"], r["wvht"]) for r in found.where("timestamp is not null")
            .orderBy("valid_from").collect()] == [(ts("2025-01-02"), ts("2025-01-04"), 1.0),
                                                  (ts("2025-01-04"), ts("2025-01-05"), None), (ts("2025-01-05"), None, 1.0)]


@pytest.mark.parametrize("when", ["2025-11-15 00:00:00", "2026-01-01 00:00:00", "2030-01-01 00:00:00"])
def test_history_agrees_with_silver_at_any_time(spark, small_dir, when):
    found = jobs.observation_history(spark, small_dir).where(
        f"valid_from <= timestamp_ntz'{when}' and (valid_to is null or valid_to > timestamp_ntz'{when}')")
    raw = spark.read.parquet(os.path.join(small_dir, "raw_buoy_observations.parquet"))
    assert rows_of(found.drop("valid_from", "valid_to")) == rows_of(silver.observations_as_of(raw, when))


def test_local_day_ends_runs_of_window_hours(spark):
    # 23:00 to 02:00 in Los Angeles, where clocks go back at 02:00; then a rough hour and a good one.
    good = [obs_row("a", f"2025-11-02 {h:02}:10", LOADED, swh=1.0, swp=12.0) for h in (6, 7, 8, 9, 11)]
    rows = mart(spark, [*good, obs_row("a", "2025-11-02 10:00", LOADED, swh=4.0, swp=12.0),
                        obs_row("b", "2025-11-02 10:00", LOADED, swh=4.0, swp=12.0)])
    found = conditions.swell_window_local_day(rows, stations(spark, [("a", 1.0, 2.0, "America/Los_Angeles")]))
    assert rows_of(found) == [
        ("a", dt.date(2025, 11, 1), 1, 1, 1, 1, ts("2025-11-01 23:00")),
        ("a", dt.date(2025, 11, 2), 5, 4, 2, 3, ts("2025-11-02 00:00")),
        ("b", dt.date(2025, 11, 2), 1, 0, 0, 0, None)]


def test_outlook_takes_the_newest_issue_of_each_coming_hour(spark):
    swell = {"swell_wave_height": 1.0, "swell_wave_period": 12.0}
    rows = [fc_row(1.0, 2.0, "2025-01-01 06:00", "2025-01-01 08:00", LOADED, wave_height=9.0, **swell),
            fc_row(1.0, 2.0, "2025-01-01 07:00", "2025-01-01 08:00", LOADED, wave_height=1.0),
            fc_row(1.0, 2.0, "2025-01-01 07:00", "2025-01-01 09:00", LOADED, **swell),
            fc_row(1.0, 2.0, "2025-01-01 07:00", "2025-01-01 06:00", LOADED, wave_height=5.0)]
    sites = stations(spark, [("a", 1.0, 2.0, "Asia/Tokyo"), ("b", 3.0, 4.0)])
    day = ("a", dt.date(2025, 1, 1))
    assert rows_of(outlook.surf_outlook(raw_fc(spark, rows), sites)) == [
        (*day, 2, ts("2025-01-01 07:00"), 1.0, 1.0, 1, ts("2025-01-01 18:00"))]
    assert rows_of(outlook.surf_outlook(raw_fc(spark, rows), sites, "2025-01-01 06:30")) == [
        (*day, 1, ts("2025-01-01 06:00"), 9.0, 9.0, 1, ts("2025-01-01 17:00"))]
    assert rows_of(outlook.surf_outlook(raw_fc(spark, []), sites)) == []


def test_large_wave_forecasts_count_once_per_hour(spark):
    heights = {8: (5.0, 4.0), 9: (5.0, 3.0), 10: (1.0, 4.5), 11: (1.0, 1.0)}
    forecasts = [fc_row(1.0, 2.0, "2025-01-01", f"2025-01-01 {h:02}:00", LOADED, wave_height=f) for h, (f, _) in heights.items()]
    seen = [obs_row("a", f"2025-01-01 {h:02}:{m}", LOADED, wvht=o - m / 100) for h, (_, o) in heights.items() for m in (10, 40)]
    seen += [obs_row("a", "2025-01-01 08:50", LOADED, wvht=4.0), obs_row("a", "2025-01-01 12:00", LOADED, wvht=9.0)]
    found = verification.big_wave_forecast_verification(
        marts.marine_forecasts(silver.latest_forecasts(raw_fc(spark, forecasts))), mart(spark, seen),
        stations(spark, [("a", 1.0, 2.0)]))
    assert rows_of(found) == [(0, 1, 1, 1, 1, 0.5, 0.5)]


def test_corrections_are_learnt_from_the_past_only(spark, small_dir):
    pairs = jobs.accuracy_pairs(spark, small_dir).where("lead_time_hours >= 0").toPandas().dropna(
        subset=["forecast_wave_height_m", "observed_wave_height_m"])
    found = jobs.bias_correction_backtest(spark, small_dir).collect()
    assert sum(r["pairs"] for r in found) == len(pairs)
    days, x, y = pairs["lead_time_hours"] // 24, pairs["forecast_wave_height_m"], pairs["observed_wave_height_m"]
    for r in found:
        month = np.datetime64(r["month"])
        own = (days == r["lead_day"]) & (pairs["forecast_issued_at"].to_numpy().astype("datetime64[M]") == month.astype("datetime64[M]"))
        past = (days == r["lead_day"]) & (pairs["observed_at"] < month)
        assert (r["pairs"], r["training_pairs"]) == (own.sum(), past.sum())
        if x[past].nunique() < 2:
            assert r["mae_corrected_m"] is None and r["improvement"] is None
            continue
        slope, intercept = np.polyfit(x[past], y[past], 1)
        assert r["mae_corrected_m"] == pytest.approx(abs(y[own] - intercept - slope * x[own]).mean(), rel=1e-6)


def test_recurring_loads_build_on_earlier_ones(spark, scratch):
    utc = dt.timezone.utc
    when = dt.datetime(2025, 1, 1, 10, tzinfo=utc)
    blank = {f.name: None for f in BUOY_SNAPSHOTS}

    def landed(name, files):
        rows = [tuple((blank | {"source_file": f"buoy_a_{stamp}.parquet", "timestamp": when, "WVHT": h}).values())
                for stamp, h in files]
        path = os.path.join(scratch, name)
        spark.createDataFrame(rows, BUOY_SNAPSHOTS).write.parquet(path)
        return spark.read.parquet(path)

    path = os.path.join(scratch, "forecasts")
    spark.createDataFrame([("marine_20250101T000000Z.parquet", 1.0, 2.0, when, 1.0, *[None] * 8)],
                          FORECAST_SNAPSHOTS).write.parquet(path)
    sites, warehouse = stations(spark, [("a", 1.0, 2.0)]), os.path.join(scratch, "warehouse")
    bronze.append_bronze(raw_obs(spark, [obs_row("a", "2025-01-01 10:00", "2025-06-01", source="z", wvht=9.0)]),
                         warehouse, "raw_buoy_observations")
    first = [("20250101T110000Z", 2.0), ("20250101T120000Z", 3.0)]
    runs = [landed("1", first), landed("2", [*first, ("20250101T130000Z", 4.0)]), landed("3", first)]
    for number, (files, height) in enumerate(zip(runs, (3.0, 4.0, 4.0))):
        run = os.path.join(scratch, f"run-{number}")
        pairs = recurring.recurring_refresh(files, spark.read.parquet(path), sites, warehouse, run)
        assert [r["observed_wave_height_m"] for r in pairs.collect()] == [height]
        assert spark.read.parquet(os.path.join(run, "coverage")).first()["n"] == 1
    assert bronze.read_bronze(spark, warehouse, "raw_buoy_observations").count() == 4
    report = recurring.load_report(spark, warehouse).where("source_file is null")
    assert {(r["table_name"], r["rows"]) for r in report.collect()} == {("raw_buoy_observations", 3), ("raw_marine_forecasts", 1)}
