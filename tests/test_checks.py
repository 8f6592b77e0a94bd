from seastate.plans import checks, silver
from tests.helpers import fc_row, obs_row, raw_fc, raw_obs


def _planted(spark):
    obs = raw_obs(spark, [
        obs_row("1", "2024-01-15 10:10", "2024-02-01", "a", 0, steepness="SWELL"),
        obs_row("1", "2024-01-15 10:40", "2024-02-01", "a", 1, steepness="Swell"),
        obs_row("1", "2024-01-15 11:10", "2024-02-01", "a", 2, steepness="STEEP "),
        obs_row("1", "2024-01-15 11:40", "2024-02-01", "a", 3),
        obs_row("1", None, "2024-02-01", "a", 4, steepness="Swell"),
    ])
    fc = raw_fc(spark, [
        fc_row(1.0, 2.0, "2024-01-14 06:17", "2024-01-15 10:00", "2024-02-01", "a", 0),
        fc_row(1.0, 2.0, "2024-01-14 06:17", "2024-01-15 10:00", "2024-02-01", "a", 1),
        fc_row(1.0, 2.0, "2024-01-14 06:17", None, "2024-02-01", "a", 2),
    ])
    return obs, fc


def test_not_null_reports_each_checked_column(spark):
    obs, fc = _planted(spark)
    got = {(r["model"], r["column_name"]): (r["failures"], r["passed"]) for r in
           checks.check_not_null(silver.latest_observations(obs),
                                 silver.latest_forecasts(fc)).collect()}
    assert got == {("stg_buoy_observations", "station_id"): (0, True),
                   ("stg_buoy_observations", "timestamp"): (1, False),
                   ("stg_marine_forecasts", "forecast_issued_at"): (0, True),
                   ("stg_marine_forecasts", "valid_time"): (1, False)}


def test_accepted_values_are_exact(spark):
    obs, _ = _planted(spark)
    got = {r["steepness"]: r["failures"] for r in
           checks.check_accepted_values(silver.latest_observations(obs)).collect()}
    assert got == {"Swell": 2, "STEEP ": 1}


def test_unique_key_fails_on_bronze_and_passes_on_silver(spark):
    obs, fc = _planted(spark)
    got = {(r["layer"], r["model"]): (r["duplicated_keys"], r["duplicate_rows"], r["passed"])
           for r in checks.check_unique_key(obs, fc, silver.latest_observations(obs),
                                            silver.latest_forecasts(fc)).collect()}
    assert got[("bronze", "forecasts")] == (1, 2, False)
    assert got[("silver", "forecasts")] == (0, 0, True)
    assert got[("bronze", "observations")] == (0, 0, True)


def test_quality_run_stores_violations(spark, scratch):
    obs, fc = _planted(spark)
    report = {r["test_name"]: (r["failures"], r["status"]) for r in
              checks.quality_test_run(silver.latest_observations(obs),
                                      silver.latest_forecasts(fc), scratch).collect()}
    assert len(report) == 7
    assert report["accepted_values_obs_steepness"] == (3, "fail")
    assert report["not_null_fc_valid_time"] == (1, "fail")
    assert report["unique_fc_key"] == (0, "pass")
    stored = spark.read.parquet(f"{scratch}/violations")
    assert stored.where("test_name = 'not_null_obs_timestamp'").count() == 1
