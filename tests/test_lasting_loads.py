"""Bronze tables that several kinds of loads share, and unusual forecast responses."""

import datetime as dt
import os
import shutil

import pyarrow as pa
import pyarrow.parquet as pq

from helpers import obs_row, raw_obs, rows_of, stations
from test_feeds import MET, PULL, WAVE
from seastate.plans import pipelines, recurring
from seastate.schemas import BUOY_FEEDS, FORECAST_PULLS
from seastate.sources import bronze, forecast_json
from seastate.streaming import incremental

GOOD = '{"hourly": {"time": ["2025-12-01T00:00"], "wave_height": [%s]}}'


def pulls(spark, bodies):
    when = dt.datetime(2025, 12, 1, 6)
    return spark.createDataFrame([(i, 1.0, 2.0, when, b) for i, b in enumerate(bodies)], FORECAST_PULLS)


def test_batch_and_incremental_loads_share_a_table(spark, scratch):
    landing = os.path.join(scratch, "landing")
    os.makedirs(landing)
    table = bronze.append_bronze(raw_obs(spark, [obs_row("1", "2024-01-15 10:00", "2024-01-16")]),
                                 scratch, "raw_buoy_observations")
    pq.write_table(pa.table({"timestamp": pa.array([dt.datetime(2024, 1, 15, 10, tzinfo=dt.timezone.utc)],
                                                   pa.timestamp("us", "UTC")), "WVHT": [1.0]}),
                   os.path.join(landing, "buoy_2_20240115T100000Z.parquet"))
    incremental.load_observation_snapshots_incrementally(spark, landing, table, os.path.join(scratch, "ck"))
    bronze.append_bronze(raw_obs(spark, [obs_row("3", "2024-01-15 10:00", "2024-01-16")]),
                         scratch, "raw_buoy_observations")
    for rows in (bronze.read_bronze(spark, scratch, "raw_buoy_observations"),
                 incremental.read_incremental_bronze(spark, table, "observations")):
        assert sorted(r["station_id"] for r in rows.collect()) == ["1", "2", "3"]


def test_only_a_single_json_value_is_accepted(spark):
    one = GOOD % 1.5
    bodies = [one, one + " trailing", one + one, f" {one} \n", one + ', "~end~"', "", "[", None,
              '{"a": 1, "a": 2, ' + one[1:]]
    reasons = {r["pull_id"]: r["reason"] for r in forecast_json.parse_pulls(pulls(spark, bodies)).collect()}
    assert reasons == {0: None, 1: "bad_json", 2: "bad_json", 3: None, 4: "bad_json", 5: "bad_json",
                       6: "bad_json", 7: "null_body", 8: None}


def test_ingest_survives_rejecting_every_pull(spark, scratch):
    assert pipelines.ingest_forecast_pulls(pulls(spark, ["{", None]), scratch).count() == 0


def test_two_responses_for_one_pull_time_never_tie(spark, scratch):
    flat = pipelines.ingest_forecast_pulls(pulls(spark, [GOOD % 1.5, GOOD % 2.5]), scratch)
    rows = pipelines.ingested_forecast_rows(flat, "2026-01-01").collect()
    assert {(r["_source_file"], r["_source_row"], r["wave_height"]) for r in rows} == {
        (rows[0]["_source_file"], 0, 1.5), (rows[0]["_source_file"], 1, 2.5)}


def test_recurring_feed_loads_add_each_pull_once(spark, scratch):
    warehouse, sites = os.path.join(scratch, "warehouse"), stations(spark, [("a", 1.0, 2.0)])
    later = PULL + dt.timedelta(hours=1)
    first = [(1, "a", "txt", PULL, MET), (2, "a", "spec", PULL, WAVE), (3, "a", "txt", PULL - dt.timedelta(days=1), "junk")]
    second = [*first, (4, "a", "txt", later, MET), (5, "a", "spec", later, WAVE.replace(" 1.5 1.2", " 2.5 1.2"))]
    response = GOOD.replace("2025-12-01T00:00", "2024-01-15T10:00") % 2.0
    forecasts = spark.createDataFrame([(1, 1.0, 2.0, dt.datetime(2024, 1, 15, 6), response)], FORECAST_PULLS)
    log, saved = os.path.join(warehouse, "loaded_files"), os.path.join(scratch, "log before the second run")

    def run(number, rows):
        pairs = recurring.recurring_feed_refresh(spark.createDataFrame(rows, BUOY_FEEDS), forecasts, sites, warehouse,
                                                 os.path.join(scratch, f"run-{number}"))
        stored = bronze.read_bronze(spark, warehouse, "raw_buoy_observations")
        return sorted((r["observed_at"].minute, r["observed_wave_height_m"]) for r in pairs.collect()), rows_of(
            stored.drop("_loaded_at"))

    pairs, loaded = run(1, first)
    assert pairs == [(10, None), (40, 1.5)] and len(loaded) == 2
    shutil.copytree(log, saved)
    pairs, loaded = run(2, second)
    assert pairs == [(10, None), (40, 2.5)] and len(loaded) == 4
    assert run(3, second) == (pairs, loaded)
    # As if the second run had stopped before it wrote the log.
    shutil.rmtree(log)
    shutil.copytree(saved, log)
    assert run(4, second) == (pairs, loaded)


def load_small_files(spark, folder, name, load):
    """Load 320 files of one row each in one batch; return the files that bronze got."""
    os.makedirs(folder)
    when = pa.array([dt.datetime(2024, 1, 15, 10, tzinfo=dt.timezone.utc)], pa.timestamp("us", "UTC"))
    for i in range(320):
        pq.write_table(pa.table({"timestamp": when}), os.path.join(folder, name % i))
    before = spark.conf.get("spark.sql.files.openCostInBytes")
    load(spark, folder, os.path.join(folder, "bronze"), os.path.join(folder, "ck"))
    assert spark.conf.get("spark.sql.files.openCostInBytes") == before
    rows = spark.read.parquet(os.path.join(folder, "bronze"))
    assert rows.count() == 320
    return rows.inputFiles()


def test_many_small_observation_files_take_few_tasks(spark, scratch):
    written = load_small_files(spark, os.path.join(scratch, "landing"), "buoy_1_20240115T10%04dZ.parquet",
                               incremental.load_observation_snapshots_incrementally)
    assert len(written) <= 2 * spark.sparkContext.defaultParallelism


def test_many_small_forecast_files_take_few_tasks(spark, scratch):
    written = load_small_files(spark, os.path.join(scratch, "landing"), "marine_20240115T10%04dZ.parquet",
                               incremental.load_forecast_snapshots_incrementally)
    assert len(written) <= 2 * spark.sparkContext.defaultParallelism


def test_split_size_of_tables_does_not_spread_small_files(spark, scratch):
    name = "spark.sql.files.maxPartitionBytes"
    session = spark.newSession()
    session.conf.set(name, "1m")
    written = load_small_files(session, os.path.join(scratch, "landing"), "marine_20240115T10%04dZ.parquet",
                               incremental.load_forecast_snapshots_incrementally)
    assert session.conf.get(name) == "1m" and len(written) <= 2 * spark.sparkContext.defaultParallelism
