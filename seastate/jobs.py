"""Runnable jobs: one function per query, taking ``(spark, data_dir)``.

``data_dir`` is a folder holding the project's tables as
``<name>.parquet``. Each job reads only the tables it needs and returns a
DataFrame. Jobs that store tables or intermediate results do so when called;
the others run when the caller acts on what they return.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from seastate.plans import (
    accuracy, bronze_audit, checks, conditions, forecast_analysis, history, marts, models,
    outlook, pipelines, silver, sites, upstream, verification,
)
from seastate.sources import buoy_text, forecast_json
from seastate.sources.tables import read_table
from seastate.storage import cut_lineage, new_run_dir

# Load stamp given to rows that the load jobs append to bronze.
DEFAULT_LOAD_TIME = "2026-04-02 00:00:00"

# Load time up to which ``silver_as_of`` rebuilds silver by default.
DEFAULT_AS_OF = silver.DEFAULT_AS_OF


# --- Layers shared by many jobs -------------------------------------------------

def silver_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    return silver.latest_observations(read_table(spark, data_dir, "raw_buoy_observations"))


def silver_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    return silver.latest_forecasts(read_table(spark, data_dir, "raw_marine_forecasts"))


def conditions_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    return marts.surf_conditions(silver_observations(spark, data_dir))


def forecasts_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    return marts.marine_forecasts(silver_forecasts(spark, data_dir))


def accuracy_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    return accuracy.forecast_accuracy_by_site(
        forecasts_mart(spark, data_dir), conditions_mart(spark, data_dir),
        read_table(spark, data_dir, "stations"))


# --- Silver and marts -----------------------------------------------------------

def latest_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest loaded version of every (station_id, timestamp)."""
    return silver_observations(spark, data_dir)


def latest_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest loaded version of every forecast key; every issue is kept."""
    return silver_forecasts(spark, data_dir)


def surf_conditions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conditions mart with local time, feet, Fahrenheit and compass labels."""
    return conditions_mart(spark, data_dir)


def surf_conditions_base(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conditions mart with fifteen renamed columns and no conversions."""
    return marts.surf_conditions_base(silver_observations(spark, data_dir))


def marine_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast mart with local times, lead time, feet and compass labels."""
    return forecasts_mart(spark, data_dir)


def coverage_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row: conditions-mart row count and earliest and latest time."""
    return marts.coverage_summary(conditions_mart(spark, data_dir))


def forecast_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first five forecast rows in time order."""
    return marts.forecast_preview(forecasts_mart(spark, data_dir))


def observation_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five newest observations."""
    return marts.observation_preview(read_table(spark, data_dir, "raw_buoy_observations"))


def observation_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every version of each observation and when it was current."""
    return history.observation_history(read_table(spark, data_dir, "raw_buoy_observations"))


# --- Forecast accuracy ----------------------------------------------------------

def forecast_accuracy_single_site(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accuracy pairs for the default station and its forecast location."""
    return accuracy.forecast_accuracy_single_site(forecasts_mart(spark, data_dir),
                                                  conditions_mart(spark, data_dir))


def forecast_accuracy_by_site(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accuracy pairs for every station, matched on its exact coordinates."""
    return accuracy_pairs(spark, data_dir)


def forecast_error_by_lead_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, bias, MAE and RMSE of wave height per lead time."""
    return accuracy.error_by_lead_time(accuracy_pairs(spark, data_dir))


def forecast_error_by_direction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Wave-height forecast error per compass sector of the observed wave direction."""
    return accuracy.error_by_observed_direction(forecasts_mart(spark, data_dir),
                                                conditions_mart(spark, data_dir),
                                                read_table(spark, data_dir, "stations"))


def forecast_error_by_site_and_lead(spark: SparkSession, data_dir: str) -> DataFrame:
    """Wave-height error per station and lead time."""
    return accuracy.error_by_site_and_lead(accuracy_pairs(spark, data_dir))


def forecast_error_by_month_and_lead(spark: SparkSession, data_dir: str) -> DataFrame:
    """Wave-height error per calendar month of the valid time and forecast day."""
    return accuracy.error_by_month_and_lead(accuracy_pairs(spark, data_dir))


def error_quantiles_by_lead(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median and 90th percentile of absolute error per lead time."""
    return accuracy.error_quantiles_by_lead(accuracy_pairs(spark, data_dir))


def forecast_asof_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each observation against the newest forecast issued 24 h or more before it."""
    return accuracy.forecast_asof_accuracy(
        forecasts_mart(spark, data_dir), conditions_mart(spark, data_dir),
        read_table(spark, data_dir, "stations"))


def forecast_skill_vs_persistence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast MAE against a last-observed-value baseline per lead time."""
    return accuracy.forecast_skill_vs_persistence(accuracy_pairs(spark, data_dir),
                                                  conditions_mart(spark, data_dir))


def forecast_skill_by_site(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast MAE against the persistence baseline per station and lead time."""
    return accuracy.forecast_skill_vs_persistence(
        accuracy_pairs(spark, data_dir), conditions_mart(spark, data_dir),
        by=("station_id", "lead_time_hours"))


def accuracy_stratified_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Up to 100 seeded random accuracy pairs per lead time."""
    return accuracy.accuracy_stratified_sample(accuracy_pairs(spark, data_dir))


def forecast_bias_correction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per forecast day, a least-squares line from forecast to observed height."""
    return accuracy.forecast_bias_correction(accuracy_pairs(spark, data_dir))


def big_wave_forecast_verification(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often forecasts of waves of 4 m and more came true, per forecast day."""
    return verification.big_wave_forecast_verification(
        forecasts_mart(spark, data_dir), conditions_mart(spark, data_dir),
        read_table(spark, data_dir, "stations"))


def bias_correction_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast error per month with and without a correction learnt before it."""
    return verification.bias_correction_backtest(accuracy_pairs(spark, data_dir))


def surf_outlook(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expected waves and hours of good swell per station and coming local day."""
    return outlook.surf_outlook(read_table(spark, data_dir, "raw_marine_forecasts"),
                                read_table(spark, data_dir, "stations"))


# --- Sea-state analytics --------------------------------------------------------

def daily_conditions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily sea state per station on the Los Angeles calendar day."""
    return conditions.daily_conditions(conditions_mart(spark, data_dir))


def daily_conditions_station_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily sea state per station on its own local calendar day."""
    return conditions.daily_conditions_station_zone(conditions_mart(spark, data_dir),
                                                    read_table(spark, data_dir, "stations"))


def hourly_conditions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly sea state per station on the UTC hour."""
    return conditions.hourly_conditions(conditions_mart(spark, data_dir))


def swell_window_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hours per station and UTC day with swell inside a surfable band."""
    return conditions.swell_window_hours(conditions_mart(spark, data_dir))


def longest_swell_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Longest unbroken run of swell-window hours per station and UTC day."""
    return conditions.longest_swell_window(conditions_mart(spark, data_dir))


def swell_window_local_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Swell-window hours and their runs per station and local day."""
    return conditions.swell_window_local_day(conditions_mart(spark, data_dir),
                                             read_table(spark, data_dir, "stations"))


def monthly_climatology(spark: SparkSession, data_dir: str) -> DataFrame:
    """Wave-height climatology per station and calendar month."""
    return conditions.monthly_climatology(conditions_mart(spark, data_dir))


def swell_direction_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Observations per swell compass point per station."""
    return conditions.swell_direction_histogram(conditions_mart(spark, data_dir))


def steepness_mix_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Steepness classes per station and month."""
    return conditions.steepness_mix_by_month(conditions_mart(spark, data_dir))


def rolling_wave_height_24h(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trailing 24-hour mean wave height at every observation."""
    return conditions.rolling_wave_height_24h(conditions_mart(spark, data_dir))


def big_wave_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs of observations at or above 4 m with gaps of at most 90 minutes."""
    return conditions.big_wave_events(conditions_mart(spark, data_dir))


def top_wave_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three highest-wave UTC days per station."""
    return conditions.top_wave_days(conditions_mart(spark, data_dir))


def conditions_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and mean wave height by zone and station with subtotals."""
    return conditions.conditions_rollup(conditions_mart(spark, data_dir),
                                        read_table(spark, data_dir, "stations"))


def station_wave_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stations ranked by mean wave height within each month."""
    return conditions.station_wave_rank(conditions_mart(spark, data_dir))


def wave_height_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate wave-height percentiles per station."""
    return conditions.wave_height_percentiles(conditions_mart(spark, data_dir))


def wave_height_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Observations over three standard deviations from their station-month mean."""
    return conditions.wave_height_anomalies(conditions_mart(spark, data_dir))


def hourly_series_filled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gap-free hourly wave-height series with interpolated hours flagged."""
    return conditions.hourly_series_filled(
        conditions.hourly_conditions(conditions_mart(spark, data_dir)))


def distinct_observation_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and estimated distinct observed hours per station, from bronze."""
    return conditions.distinct_observation_hours(
        read_table(spark, data_dir, "raw_buoy_observations"))


# --- Forecast evolution -----------------------------------------------------------

def latest_forecast_per_valid_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Newest forecast issued no later than each location's valid hour."""
    return forecast_analysis.latest_forecast_per_valid_hour(silver_forecasts(spark, data_dir))


def forecast_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Change of each valid hour's forecast from one issue to the next."""
    return forecast_analysis.forecast_revisions(silver_forecasts(spark, data_dir))


def forecast_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spread of the issues made for one location and valid hour."""
    return forecast_analysis.forecast_spread(silver_forecasts(spark, data_dir))


def forecast_issue_cadence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct issues per forecast location and UTC day."""
    return forecast_analysis.forecast_issue_cadence(silver_forecasts(spark, data_dir))


# --- Bronze audits and sites -----------------------------------------------------

def load_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bronze rows per table, source file and load, with table totals."""
    return bronze_audit.load_audit(read_table(spark, data_dir, "raw_buoy_observations"),
                                   read_table(spark, data_dir, "raw_marine_forecasts"))


def duplicate_load_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repeated and conflicting bronze keys per station."""
    return bronze_audit.duplicate_load_report(
        read_table(spark, data_dir, "raw_buoy_observations"))


def observation_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Observations whose loaded versions disagree, with the changed measures."""
    return bronze_audit.observation_corrections(
        read_table(spark, data_dir, "raw_buoy_observations"))


def late_arrival_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load delay buckets per station."""
    return bronze_audit.late_arrival_report(
        read_table(spark, data_dir, "raw_buoy_observations"))


def station_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest observation and load per station, and hours since, at the last load."""
    return bronze_audit.station_freshness(
        read_table(spark, data_dir, "raw_buoy_observations"),
        read_table(spark, data_dir, "stations"))


def sensor_null_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of NULLs per station and measure in silver observations."""
    return bronze_audit.sensor_null_rates(silver_observations(spark, data_dir))


def observation_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reporting gaps longer than two hours per station."""
    return bronze_audit.observation_gaps(silver_observations(spark, data_dir))


def silver_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver observations as they stood at the start of 2026."""
    return silver.observations_as_of(read_table(spark, data_dir, "raw_buoy_observations"),
                                     DEFAULT_AS_OF)


def nearest_forecast_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nearest forecast location of every station by great-circle distance."""
    return sites.nearest_forecast_location(read_table(spark, data_dir, "stations"),
                                           read_table(spark, data_dir, "raw_marine_forecasts"))


def upstream_wave_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many hours ahead each of a station's nearest buoys announces its waves."""
    return upstream.upstream_wave_lag(
        conditions.hourly_conditions(conditions_mart(spark, data_dir)), read_table(spark, data_dir, "stations"))


def unmatched_forecast_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast locations that match no station exactly."""
    return sites.unmatched_forecast_locations(
        read_table(spark, data_dir, "raw_marine_forecasts"),
        read_table(spark, data_dir, "stations"))


def stations_without_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stations with no forecast at their exact coordinates."""
    return sites.stations_without_forecasts(
        read_table(spark, data_dir, "stations"),
        read_table(spark, data_dir, "raw_buoy_observations"),
        read_table(spark, data_dir, "raw_marine_forecasts"))


# --- Data checks ---------------------------------------------------------------------

def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """NULL counts of the silver key columns."""
    return checks.check_not_null(silver_observations(spark, data_dir),
                                 silver_forecasts(spark, data_dir))


def check_accepted_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unexpected steepness values in silver observations."""
    return checks.check_accepted_values(silver_observations(spark, data_dir))


def check_unique_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Duplicated keys on silver and bronze for both models."""
    raw_obs = read_table(spark, data_dir, "raw_buoy_observations")
    raw_fc = read_table(spark, data_dir, "raw_marine_forecasts")
    return checks.check_unique_key(raw_obs, raw_fc, silver.latest_observations(raw_obs),
                                   silver.latest_forecasts(raw_fc))


def quality_test_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """The seven silver tests as one run; violating rows are stored for inspection."""
    return checks.quality_test_run(cut_lineage(silver_observations(spark, data_dir)),
                                   cut_lineage(silver_forecasts(spark, data_dir)),
                                   new_run_dir(spark, "quality_test_run"))


# --- Ingest and loads ------------------------------------------------------------

def buoy_feed_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse landed text payloads; store rejects, per-pull snapshots and counts."""
    return pipelines.ingest_buoy_feeds(read_table(spark, data_dir, "buoy_feeds"),
                                       new_run_dir(spark, "buoy_feed_ingest"))


def feed_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed text payloads and lines the buoy ingest cannot use, with reasons."""
    payloads = buoy_text.dedupe_payloads(read_table(spark, data_dir, "buoy_feeds"))
    return buoy_text.feed_rejects(buoy_text.parse_feed_lines(payloads))


def feed_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted met and wave lines and merged rows per pull."""
    feeds = read_table(spark, data_dir, "buoy_feeds")
    # Parsed once: the narrow lines feed both the line counts and the merge.
    parsed = cut_lineage(buoy_text.parse_feed_lines(buoy_text.dedupe_payloads(feeds))
                         .select("station_id", "pulled_at", "feed", "reason", "timestamp"))
    return buoy_text.pull_row_counts(feeds.select("station_id", "pulled_at"), parsed,
                                     buoy_text.merged_keys(parsed))


def feed_header_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Header layouts per station and feed with first and last use."""
    return buoy_text.header_variants(read_table(spark, data_dir, "buoy_feeds"))


def forecast_feed_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten landed forecast responses; store rejects and per-issue snapshots."""
    return pipelines.ingest_forecast_pulls(read_table(spark, data_dir, "forecast_pulls"),
                                           new_run_dir(spark, "forecast_feed_ingest"))


def forecast_pull_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed forecast pulls that cannot be flattened, with reasons."""
    return forecast_json.pull_rejects(read_table(spark, data_dir, "forecast_pulls"))


def buoy_snapshot_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append landed observation snapshot rows to a bronze table."""
    warehouse = new_run_dir(spark, "buoy_snapshot_load")
    return pipelines.load_observation_snapshot_rows(
        read_table(spark, data_dir, "buoy_snapshots"), warehouse, DEFAULT_LOAD_TIME)


def forecast_snapshot_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append landed forecast snapshot rows to a bronze table."""
    warehouse = new_run_dir(spark, "forecast_snapshot_load")
    return pipelines.load_forecast_snapshot_rows(
        read_table(spark, data_dir, "forecast_snapshots"), warehouse, DEFAULT_LOAD_TIME)


def transform_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild silver, marts and views from bronze, run the checks, return accuracy."""
    acc, _ = pipelines.transform_refresh(
        read_table(spark, data_dir, "raw_buoy_observations"),
        read_table(spark, data_dir, "raw_marine_forecasts"),
        read_table(spark, data_dir, "stations"), new_run_dir(spark, "transform_refresh"))
    return acc


def scheduled_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest feeds, load snapshots into bronze, rebuild everything, run the checks."""
    tables = [read_table(spark, data_dir, name) for name in (
        "buoy_feeds", "forecast_pulls", "buoy_snapshots", "forecast_snapshots",
        "raw_buoy_observations", "raw_marine_forecasts", "stations")]
    return pipelines.scheduled_refresh(
        *tables,
        new_run_dir(spark, "scheduled_refresh"), DEFAULT_LOAD_TIME)


# --- Models ------------------------------------------------------------------------

def station_climate_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stations grouped by their monthly wave climate with k-means."""
    return models.station_climate_clusters(conditions_mart(spark, data_dir))


def wave_height_nowcast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Next-hour wave-height model scored on held-out recent hours."""
    return models.wave_height_nowcast(conditions_mart(spark, data_dir),
                                      silver_forecasts(spark, data_dir),
                                      read_table(spark, data_dir, "stations"))

