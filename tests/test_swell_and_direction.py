"""Swell-window hours and forecast error by observed wave direction, on small
hand-built rows with NULLs, band edges, negative leads and other stations."""

import datetime as dt

import pytest

from seastate.plans import accuracy, conditions, marts, silver
from tests.helpers import fc_row, obs_row, raw_fc, raw_obs, rows_of, stations


def _conditions(spark, rows):
    return marts.surf_conditions(silver.latest_observations(raw_obs(spark, rows)))


def test_swell_window_hours_counts_hours_wholly_in_band(spark):
    L = "2024-03-01 00:00"
    got = rows_of(conditions.swell_window_hours(_conditions(spark, [
        # 06h: both observations in band, edges included -> window hour.
        obs_row("S", "2024-01-15 06:00", L, swh=0.9, swp=10.0),
        obs_row("S", "2024-01-15 06:30", L, swh=3.0, swp=14.0),
        # 07h: one observation above the band -> observed, not a window hour.
        obs_row("S", "2024-01-15 07:00", L, swh=1.5, swp=12.0),
        obs_row("S", "2024-01-15 07:30", L, swh=3.01, swp=12.0),
        # 08h: period too short.
        obs_row("S", "2024-01-15 08:10", L, swh=1.5, swp=9.99),
        # 09h: only a NULL period -> not observed at all.
        obs_row("S", "2024-01-15 09:10", L, swh=1.5),
        # 10h: the row without a period is ignored, the other is in band.
        obs_row("S", "2024-01-15 10:05", L, swh=5.0),
        obs_row("S", "2024-01-15 10:35", L, swh=2.0, swp=11.0),
        # Next UTC day, and another station; NULL timestamps never count.
        obs_row("S", "2024-01-16 00:20", L, swh=1.0, swp=10.0),
        obs_row("T", "2024-01-15 06:00", L, swh=0.5, swp=15.0),
        obs_row("T", None, L, swh=1.0, swp=12.0),
    ])))
    assert got == [("S", dt.date(2024, 1, 15), 4, 2), ("S", dt.date(2024, 1, 16), 1, 1),
                   ("T", dt.date(2024, 1, 15), 1, 0)]


def test_error_by_observed_direction(spark):
    L = "2024-03-01 00:00"
    fc = marts.marine_forecasts(silver.latest_forecasts(raw_fc(spark, [
        fc_row(5.0, 6.0, "2024-01-15 08:00", "2024-01-15 10:00", L, wave_height=1.0),
        # Issued after its valid hour (negative lead): not scored.
        fc_row(5.0, 6.0, "2024-01-15 12:00", "2024-01-15 10:00", L, wave_height=9.0),
        fc_row(5.0, 6.0, "2024-01-15 08:00", "2024-01-15 11:00", L, wave_height=2.0),
        # A grid point with no station.
        fc_row(7.0, 8.0, "2024-01-15 08:00", "2024-01-15 10:00", L, wave_height=4.0),
    ])))
    obs = _conditions(spark, [
        obs_row("S", "2024-01-15 10:10", L, wvht=1.5, mwd=0.0),
        obs_row("S", "2024-01-15 10:40", L, wvht=0.5, mwd=355.0),
        obs_row("S", "2024-01-15 11:10", L, wvht=3.0, mwd=180.0),
        obs_row("S", "2024-01-15 11:40", L, wvht=2.5),
        obs_row("S", "2024-01-15 11:50", L, mwd=180.0),
    ])
    got = {r["observed_wave_direction_compass"]: r for r in accuracy.error_by_observed_direction(
        fc, obs, stations(spark, [("S", 5.0, 6.0)])).collect()}
    assert set(got) == {"N", "S", None}
    assert got["N"]["pairs"] == 2
    assert got["N"]["bias_m"] == pytest.approx(0.0)
    assert got["N"]["mae_m"] == pytest.approx(0.5)
    assert got["S"]["pairs"] == 1 and got["S"]["bias_m"] == pytest.approx(1.0)
    assert got[None]["pairs"] == 1 and got[None]["rmse_m"] == pytest.approx(0.5)


def test_longest_swell_window_runs_break_at_gaps_and_bad_hours(spark):
    L = "2024-03-01 00:00"
    good = {"swh": 1.5, "swp": 12.0}
    got = rows_of(conditions.longest_swell_window(_conditions(spark, [
        # Run of two (01h, 02h), broken by a bad hour (03h), then a run of
        # three (04h-06h), then a missing hour (07h) and a lone hour (08h).
        obs_row("S", "2024-01-15 01:00", L, **good),
        obs_row("S", "2024-01-15 02:30", L, **good),
        obs_row("S", "2024-01-15 03:00", L, swh=0.5, swp=12.0),
        obs_row("S", "2024-01-15 04:00", L, **good),
        obs_row("S", "2024-01-15 05:10", L, **good),
        obs_row("S", "2024-01-15 06:50", L, **good),
        obs_row("S", "2024-01-15 08:00", L, **good),
        # Two runs of one hour: the earlier one is reported.
        obs_row("S", "2024-01-16 10:00", L, **good),
        obs_row("S", "2024-01-16 12:00", L, **good),
        # A day with no window hour at all.
        obs_row("T", "2024-01-15 06:00", L, swh=5.0, swp=15.0),
    ])))
    assert got == [
        ("S", dt.date(2024, 1, 15), 3, dt.datetime(2024, 1, 15, 4, 0)),
        ("S", dt.date(2024, 1, 16), 1, dt.datetime(2024, 1, 16, 10, 0)),
        ("T", dt.date(2024, 1, 15), 0, None),
    ]
