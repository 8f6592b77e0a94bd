"""Each query against its SQL statement of the same result, run by DuckDB."""

import math
import os

import duckdb
import pytest

from seastate import jobs
from seastate.plans import (
    accuracy, bronze_audit, checks, conditions, forecast_analysis, marts, silver, sites,
)
from seastate.sources import buoy_text, forecast_json

TABLES = ["stations", "buoy_feeds", "forecast_pulls", "buoy_snapshots", "forecast_snapshots",
          "raw_buoy_observations", "raw_marine_forecasts"]

CASES = {
    "latest_observations": silver.LATEST_OBSERVATIONS_SQL,
    "latest_forecasts": silver.LATEST_FORECASTS_SQL,
    "surf_conditions": marts.SURF_CONDITIONS_SQL,
    "surf_conditions_base": marts.SURF_CONDITIONS_BASE_SQL,
    "marine_forecasts": marts.MARINE_FORECASTS_SQL,
    "coverage_summary": marts.COVERAGE_SUMMARY_SQL,
    "forecast_preview": marts.FORECAST_PREVIEW_SQL,
    "forecast_accuracy_by_site": accuracy.FORECAST_ACCURACY_BY_SITE_SQL,
    "forecast_error_by_lead_time": accuracy.ERROR_BY_LEAD_TIME_SQL,
    "forecast_error_by_site_and_lead": accuracy.ERROR_BY_SITE_AND_LEAD_SQL,
    "forecast_error_by_month_and_lead": accuracy.ERROR_BY_MONTH_AND_LEAD_SQL,
    "forecast_error_by_direction": accuracy.ERROR_BY_OBSERVED_DIRECTION_SQL,
    "forecast_asof_accuracy": accuracy.FORECAST_ASOF_ACCURACY_SQL,
    "forecast_skill_vs_persistence": accuracy.FORECAST_SKILL_VS_PERSISTENCE_SQL,
    "forecast_bias_correction": accuracy.FORECAST_BIAS_CORRECTION_SQL,
    "daily_conditions": conditions.DAILY_CONDITIONS_SQL,
    "daily_conditions_station_zone": conditions.DAILY_CONDITIONS_STATION_ZONE_SQL,
    "forecast_skill_by_site": accuracy.FORECAST_SKILL_BY_SITE_SQL,
    "hourly_conditions": conditions.HOURLY_CONDITIONS_SQL,
    "swell_window_hours": conditions.SWELL_WINDOW_HOURS_SQL,
    "longest_swell_window": conditions.LONGEST_SWELL_WINDOW_SQL,
    "monthly_climatology": conditions.MONTHLY_CLIMATOLOGY_SQL,
    "swell_direction_histogram": conditions.SWELL_DIRECTION_HISTOGRAM_SQL,
    "steepness_mix_by_month": conditions.STEEPNESS_MIX_BY_MONTH_SQL,
    "rolling_wave_height_24h": conditions.ROLLING_WAVE_HEIGHT_24H_SQL,
    "big_wave_events": conditions.BIG_WAVE_EVENTS_SQL,
    "top_wave_days": conditions.TOP_WAVE_DAYS_SQL,
    "conditions_rollup": conditions.CONDITIONS_ROLLUP_SQL,
    "station_wave_rank": conditions.STATION_WAVE_RANK_SQL,
    "wave_height_anomalies": conditions.WAVE_HEIGHT_ANOMALIES_SQL,
    "hourly_series_filled": conditions.HOURLY_SERIES_FILLED_SQL,
    "latest_forecast_per_valid_hour": forecast_analysis.LATEST_FORECAST_PER_VALID_HOUR_SQL,
    "forecast_revisions": forecast_analysis.FORECAST_REVISIONS_SQL,
    "forecast_spread": forecast_analysis.FORECAST_SPREAD_SQL,
    "forecast_issue_cadence": forecast_analysis.FORECAST_ISSUE_CADENCE_SQL,
    "load_audit": bronze_audit.LOAD_AUDIT_SQL,
    "duplicate_load_report": bronze_audit.DUPLICATE_LOAD_REPORT_SQL,
    "observation_corrections": bronze_audit.OBSERVATION_CORRECTIONS_SQL,
    "late_arrival_report": bronze_audit.LATE_ARRIVAL_REPORT_SQL,
    "station_freshness": bronze_audit.STATION_FRESHNESS_SQL,
    "sensor_null_rates": bronze_audit.SENSOR_NULL_RATES_SQL,
    "observation_gaps": bronze_audit.OBSERVATION_GAPS_SQL,
    "silver_as_of": silver.SILVER_AS_OF_SQL,
    "nearest_forecast_location": sites.NEAREST_FORECAST_LOCATION_SQL,
    "unmatched_forecast_locations": sites.UNMATCHED_FORECAST_LOCATIONS_SQL,
    "stations_without_forecasts": sites.STATIONS_WITHOUT_FORECASTS_SQL,
    "check_not_null": checks.CHECK_NOT_NULL_SQL,
    "check_accepted_values": checks.CHECK_ACCEPTED_VALUES_SQL,
    "check_unique_key": checks.CHECK_UNIQUE_KEY_SQL,
    "quality_test_run": checks.QUALITY_TEST_RUN_SQL,
    "buoy_feed_ingest": buoy_text.BUOY_FEED_INGEST_SQL,
    "feed_rejects": buoy_text.FEED_REJECTS_SQL,
    "feed_row_counts": buoy_text.FEED_ROW_COUNTS_SQL,
    "feed_header_variants": buoy_text.FEED_HEADER_VARIANTS_SQL,
    "forecast_feed_ingest": forecast_json.FORECAST_FEED_INGEST_SQL,
    "forecast_pull_rejects": forecast_json.FORECAST_PULL_REJECTS_SQL,
    "transform_refresh": accuracy.FORECAST_ACCURACY_BY_SITE_SQL,
}


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def dataset(request, data_root):
    folder = os.path.join(data_root, request.param)
    if not os.path.isdir(folder):
        pytest.skip(f"{folder} not present")
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return folder, con


def _norm(v):
    if isinstance(v, list):
        return tuple(_norm(x) for x in v)
    return v


def _key(row):
    return tuple((x is None, str(type(x)), round(x, 6) if isinstance(x, float) else x)
                 for x in row)


def _same(a, b):
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    return a == b


@pytest.mark.parametrize("name", sorted(CASES))
def test_query_matches_sql(spark, dataset, name):
    folder, con = dataset
    df = getattr(jobs, name)(spark, folder)
    got = sorted((tuple(_norm(v) for v in r) for r in df.collect()), key=_key)
    res = con.execute(CASES[name])
    want = sorted((tuple(_norm(v) for v in r) for r in res.fetchall()), key=_key)
    assert df.columns == [d[0] for d in res.description]
    assert len(got) == len(want)
    for g, w in zip(got, want):
        assert all(_same(x, y) for x, y in zip(g, w)), (g, w)
