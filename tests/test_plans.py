"""Physical-plan properties that matter at scale."""

import io
from contextlib import redirect_stdout

from seastate import jobs


def formatted(df) -> str:
    buf = io.StringIO()
    with redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


CORE = ["latest_observations", "surf_conditions", "marine_forecasts",
        "forecast_accuracy_by_site", "forecast_error_by_lead_time", "rolling_wave_height_24h",
        "big_wave_events", "forecast_skill_vs_persistence", "feed_rejects",
        "forecast_pull_rejects", "station_freshness", "hourly_series_filled"]


def test_no_python_evaluation_or_cartesian_product(spark, small_dir):
    for name in CORE:
        text = formatted(getattr(jobs, name)(spark, small_dir))
        for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct",
                    "BroadcastNestedLoopJoin"):
            assert bad not in text, (name, bad)


def test_latest_wins_prunes_before_shuffle(spark, small_dir):
    assert "WindowGroupLimit" in formatted(jobs.latest_observations(spark, small_dir))


def test_single_site_filters_reach_the_scan(spark, small_dir):
    text = formatted(jobs.forecast_accuracy_single_site(spark, small_dir))
    assert "EqualTo(latitude,33.418)" in text and "EqualTo(longitude,-118.012)" in text
    assert "EqualTo(station_id,590001)" in text


def test_scans_read_only_needed_columns(spark, small_dir):
    text = formatted(jobs.forecast_error_by_lead_time(spark, small_dir))
    schemas = [line for line in text.splitlines() if "ReadSchema" in line]
    assert len(schemas) >= 3
    for unused in ("pres:", "dewp:", "wind_wave_period:", "station_name:", "time_zone:"):
        assert all(unused not in s for s in schemas), unused


def _exchanges(text: str) -> list[str]:
    return [line for line in text.splitlines() if "hashpartitioning(" in line]


def test_row_level_windows_split_stations_by_day(spark, small_dir):
    import re

    for name, bucket in (("rolling_wave_height_24h", "_home"), ("big_wave_events", "_day"),
                         ("observation_gaps", "_day"), ("forecast_skill_vs_persistence", "_day")):
        parts = _exchanges(formatted(getattr(jobs, name)(spark, small_dir)))
        assert any(re.search(rf"hashpartitioning\(station_id#\d+, {bucket}#\d+", p)
                   for p in parts), name


def test_sample_prunes_each_lead_time_before_shuffle(spark, small_dir):
    text = formatted(jobs.accuracy_stratified_sample(spark, small_dir))
    assert "WindowGroupLimit" in text and "Partial" in text
