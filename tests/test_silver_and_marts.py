

from seastate.plans import accuracy, marts, silver
from seastate.sources.tables import read_table
from tests.helpers import fc_row, obs_row, raw_fc, raw_obs, rows_of, stations, ts


def test_latest_version_wins_whole_row_including_nulls(spark):
    bronze = raw_obs(spark, [
        obs_row("1", "2024-01-15 10:10", "2024-02-01 00:00", "a", 0, wvht=1.0, swh=2.0),
        obs_row("1", "2024-01-15 10:10", "2024-02-01 00:01", "a", 0, swh=2.5),
    ])
    out = silver.latest_observations(bronze).collect()
    assert len(out) == 1 and out[0]["wvht"] is None and out[0]["swh"] == 2.5


def test_ties_on_load_time_break_by_file_then_row(spark):
    bronze = raw_obs(spark, [
        obs_row("1", "2024-01-15 10:10", "2024-02-01 00:00", "buoy_1_20240115T100000Z", 3,
                wvht=1.0),
        obs_row("1", "2024-01-15 10:10", "2024-02-01 00:00", "buoy_1_20240115T110000Z", 0,
                wvht=2.0),
        obs_row("1", "2024-01-15 10:40", "2024-02-01 00:00", "x", 1, wvht=3.0),
        obs_row("1", "2024-01-15 10:40", "2024-02-01 00:00", "x", 2, wvht=4.0),
    ])
    got = {r["timestamp"]: r["wvht"] for r in silver.latest_observations(bronze).collect()}
    assert got == {ts("2024-01-15 10:10"): 2.0, ts("2024-01-15 10:40"): 4.0}


def test_null_timestamps_group_per_station(spark):
    bronze = raw_obs(spark, [
        obs_row("1", None, "2024-02-01 00:00", "a", 0, wvht=1.0),
        obs_row("1", None, "2024-02-01 00:05", "a", 1, wvht=2.0),
        obs_row("2", None, "2024-02-01 00:00", "a", 2, wvht=3.0),
    ])
    got = sorted((r["station_id"], r["wvht"]) for r in silver.latest_observations(bronze).collect())
    assert got == [("1", 2.0), ("2", 3.0)]


def test_adding_copies_never_changes_silver(spark, small_dir):
    from seastate.sources.tables import read_table

    bronze = read_table(spark, small_dir, "raw_buoy_observations")
    once = rows_of(silver.latest_observations(bronze))
    doubled = bronze.unionByName(bronze.sample(fraction=0.3, seed=3)).repartition(13)
    assert rows_of(silver.latest_observations(doubled)) == once


def test_every_issue_of_a_valid_hour_survives(spark):
    bronze = raw_fc(spark, [
        fc_row(1.0, 2.0, "2024-01-14 06:17", "2024-01-15 10:00", "2024-02-01 00:00", "a", 0,
               wave_height=1.0),
        fc_row(1.0, 2.0, "2024-01-14 06:17", "2024-01-15 10:00", "2024-02-01 00:09", "b", 0,
               wave_height=1.1),
        fc_row(1.0, 2.0, "2024-01-15 06:17", "2024-01-15 10:00", "2024-02-01 00:00", "a", 1,
               wave_height=2.0),
        fc_row(1.0, 2.0, "2024-01-15 06:17", "2024-01-15 10:00", "2024-02-01 00:05", "c", 1,
               wave_height=2.2),
    ])
    got = sorted(r["wave_height"] for r in silver.latest_forecasts(bronze).collect())
    assert got == [1.1, 2.2]


def test_accuracy_pairs_every_observation_in_the_hour(spark):
    fc = marts.marine_forecasts(silver.latest_forecasts(raw_fc(spark, [
        fc_row(33.418, -118.012, "2024-01-15 08:17", "2024-01-15 10:00", "2024-02-01 00:00",
               wave_height=1.25),
    ])))
    obs = marts.surf_conditions(silver.latest_observations(raw_obs(spark, [
        obs_row("590001", "2024-01-15 10:10", "2024-02-01 00:00", wvht=1.0),
        obs_row("590001", "2024-01-15 10:40", "2024-02-01 00:00", wvht=1.5),
        obs_row("590001", "2024-01-15 11:10", "2024-02-01 00:00", wvht=2.0),
    ])))
    got = sorted((r["wave_height_error_m"], r["wave_height_abs_error_m"], r["lead_time_hours"])
                 for r in accuracy.forecast_accuracy_single_site(fc, obs).collect())
    assert got == [(-0.25, 0.25, 2), (0.25, 0.25, 2)]


def test_negative_lead_and_null_height_rows_stay(spark):
    fc = marts.marine_forecasts(silver.latest_forecasts(raw_fc(spark, [
        fc_row(5.0, 6.0, "2024-01-15 12:17", "2024-01-15 10:00", "2024-02-01 00:00",
               wave_height=1.25),
    ])))
    obs = marts.surf_conditions(silver.latest_observations(raw_obs(spark, [
        obs_row("S", "2024-01-15 10:10", "2024-02-01 00:00"),
        obs_row("T", "2024-01-15 10:10", "2024-02-01 00:00", wvht=9.0),
    ])))
    sites = stations(spark, [("S", 5.0, 6.0)])
    rows = accuracy.forecast_accuracy_by_site(fc, obs, sites).collect()
    assert len(rows) == 1
    r = rows[0]
    assert (r["station_id"], r["lead_time_hours"], r["wave_height_error_m"]) == ("S", -2, None)


def test_coverage_summary_of_empty_mart(spark):
    empty = marts.surf_conditions(silver.latest_observations(raw_obs(spark, [])))
    assert tuple(marts.coverage_summary(empty).first()) == (0, None, None)


def test_marts_have_expected_columns(spark):
    obs = marts.surf_conditions(silver.latest_observations(raw_obs(spark, [])))
    assert obs.columns[:3] == ["station_id", "timestamp", "timestamp_local"]
    assert len(obs.columns) == 22
    assert len(marts.surf_conditions_base(silver.latest_observations(raw_obs(spark, []))).columns) == 15
    fc = marts.marine_forecasts(silver.latest_forecasts(raw_fc(spark, [])))
    assert len(fc.columns) == 22 and dict(fc.dtypes)["lead_time_hours"] == "bigint"


def test_preview_is_first_five_in_time_order(spark):
    rows = [fc_row(1.0, float(i), "2024-01-14 06:17", f"2024-01-15 {10 + i % 3}:00",
                   "2024-02-01 00:00", row=i) for i in range(8)]
    rows.append(fc_row(1.0, 9.0, "2024-01-14 06:17", None, "2024-02-01 00:00", row=9))
    prev = marts.forecast_preview(marts.marine_forecasts(
        silver.latest_forecasts(raw_fc(spark, rows)))).collect()
    assert [r["valid_time"].hour for r in prev] == [10, 10, 10, 11, 11]
    assert [r["longitude"] for r in prev] == [0.0, 3.0, 6.0, 1.0, 4.0]


def test_tasks_read_bounded_pieces_unless_the_session_says_otherwise(spark, small_dir):
    name = "spark.sql.files.maxPartitionBytes"
    own, unset = spark.newSession(), spark.newSession()
    own.conf.set(name, "64m")
    for session in (own, unset):
        read_table(session, small_dir, "raw_buoy_observations")
    assert (own.conf.get(name), unset.conf.get(name)) == ("64m", f"{8 << 20}b")


def test_tasks_get_bounded_pieces_of_a_shuffle_unless_the_session_says_otherwise(spark, small_dir):
    name = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    own, unset = spark.newSession(), spark.newSession()
    own.conf.set(name, "64m")
    for session in (own, unset):
        read_table(session, small_dir, "raw_buoy_observations")
    assert (own.conf.get(name), unset.conf.get(name)) == ("64m", f"{16 << 20}b")
