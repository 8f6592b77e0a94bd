"""Incremental and streaming jobs on small landed files, across restarts."""

import os

from pyspark.sql import functions as F

from seastate.plans import marts, silver
from seastate.schemas import OBSERVATION_MEASURES
from seastate.sources.tables import read_table
from seastate.streaming import bronze_streams, incremental
from seastate.streaming.upsert import observation_store
from tests.helpers import fc_row, obs_row, raw_fc, raw_obs, rows_of, stations


def test_upsert_is_order_free_and_idempotent(spark, small_dir, scratch):
    bronze = read_table(spark, small_dir, "raw_buoy_observations")
    parts = bronze.withColumn("_b", F.pmod(F.xxhash64("_source_file", "_source_row"), F.lit(3)))
    store = observation_store(spark, os.path.join(scratch, "silver"))
    for b in (2, 0, 2, 1):
        store.merge(parts.where(F.col("_b") == b).drop("_b"))
    assert rows_of(store.read_silver()) == rows_of(silver.latest_observations(bronze))


def test_failed_merge_leaves_table_unchanged(spark, scratch):
    store = observation_store(spark, os.path.join(scratch, "silver"))
    store.merge(raw_obs(spark, [obs_row("1", "2024-01-15 10:10", "2024-02-01", wvht=1.0)]))
    before = rows_of(store.read_silver())
    bad = raw_obs(spark, [obs_row("1", "2024-01-15 10:10", "2024-02-02", wvht=2.0)]).withColumn(
        "wvht", F.raise_error(F.lit("sensor feed broke")).cast("double"))
    try:
        store.merge(bad)
    except Exception:
        pass
    assert rows_of(store.read_silver()) == before


def test_streaming_latest_accepts_late_corrections_after_restart(spark, scratch):
    landing, state = os.path.join(scratch, "landing"), os.path.join(scratch, "state")
    raw_obs(spark, [obs_row("1", "2024-01-15 10:10", "2024-02-01", "a", 0, wvht=1.0),
                    obs_row("1", "2024-01-15 10:40", "2024-02-01", "a", 1, wvht=1.5)]) \
        .write.mode("append").parquet(landing)
    first = bronze_streams.stream_latest_observations(spark, landing, state)
    assert first.count() == 2
    # A correction loaded weeks later must still replace the older version.
    raw_obs(spark, [obs_row("1", "2024-01-15 10:10", "2024-03-01", "b", 0, wvht=9.0)]) \
        .write.mode("append").parquet(landing)
    second = {r["timestamp"].minute: r["wvht"] for r in
              bronze_streams.stream_latest_observations(spark, landing, state).collect()}
    assert second == {10: 9.0, 40: 1.5}


def test_accuracy_stream_stores_only_compared_measures_and_replaces_old_pairs(spark, scratch):
    landing, state = os.path.join(scratch, "landing"), os.path.join(scratch, "state")
    forecasts = marts.marine_forecasts(silver.latest_forecasts(raw_fc(spark, [
        fc_row(33.4, -118.0, "2024-01-15 00:00", "2024-01-15 10:00", "2024-02-01", wave_height=2.0)])))
    sites = stations(spark, [("1", 33.4, -118.0)])
    for rows in ([obs_row("1", "2024-01-15 10:10", "2024-02-01", "a", 0, wvht=1.0, wspd=5.0),
                  obs_row("1", "2024-01-15 10:40", "2024-02-01", "a", 1, wvht=1.5)],
                 [obs_row("1", "2024-01-15 10:10", "2024-03-01", "b", 0, wvht=9.0), obs_row("1", None, "2024-03-01")]):
        raw_obs(spark, rows).write.mode("append").parquet(landing)
        pairs = bronze_streams.stream_forecast_accuracy(spark, landing, forecasts, sites, state)
    assert {r["observed_at"].minute: r["observed_wave_height_m"] for r in pairs.collect()} == {10: 9.0, 40: 1.5}
    stored = spark.read.parquet(os.path.join(state, "silver")).columns
    assert set(stored) & set(OBSERVATION_MEASURES) == {"wvht", "swh"}


def test_hourly_load_stats_count_late_copies_and_keep_no_state_in_executors(spark, scratch):
    landing, state = os.path.join(scratch, "landing"), os.path.join(scratch, "state")
    for rows in ([obs_row("1", "2024-01-15 10:10", "2024-02-01"), obs_row("1", "2024-01-15 10:40", "2024-02-01"),
                  obs_row("2", "2024-01-16 10:10", "2024-02-01"), obs_row("1", None, "2024-02-01")],
                 [obs_row("1", "2024-01-15 10:10", "2024-03-01"), obs_row(None, "2024-01-15 10:10", "2024-03-01")]):
        raw_obs(spark, rows).coalesce(1).write.mode("append").parquet(landing)
        stats = bronze_streams.stream_hourly_load_stats(spark, landing, state)
    found = {(r["station_id"], r["hour"].day): (r["rows_loaded"], r["distinct_times"], r["last_loaded_at"].month)
             for r in stats.collect()}
    assert found == {("1", 15): (3, 2, 3), ("2", 16): (1, 1, 2), (None, 15): (1, 1, 3)}
    assert not [folder for folder, _, _ in os.walk(state) if os.path.basename(folder) == "state" and folder != state]


def test_incremental_load_never_rereads_a_file(spark, small_dir, scratch):
    import pyarrow as pa
    import pyarrow.parquet as pq
    import datetime as dt

    landing = os.path.join(scratch, "landing")
    os.makedirs(landing)
    t = pa.array([dt.datetime(2024, 1, 15, 10, tzinfo=dt.timezone.utc)],
                 pa.timestamp("us", "UTC"))
    table_path, ck = os.path.join(scratch, "bronze"), os.path.join(scratch, "ck")
    pq.write_table(pa.table({"timestamp": t, "WVHT": [1.0]}),
                   os.path.join(landing, "buoy_1_20240115T100000Z.parquet"))
    incremental.load_observation_snapshots_incrementally(spark, landing, table_path, ck)
    incremental.load_observation_snapshots_incrementally(spark, landing, table_path, ck)
    pq.write_table(pa.table({"timestamp": t, "WVHT": pa.array([2], pa.int64())}),
                   os.path.join(landing, "buoy_2_20240115T110000Z.parquet"))
    incremental.load_observation_snapshots_incrementally(spark, landing, table_path, ck)
    got = sorted((r["station_id"], r["wvht"]) for r in
                 incremental.read_incremental_bronze(spark, table_path, "observations").collect())
    assert got == [("1", 1.0), ("2", 2.0)]


def test_feed_stream_pairs_feeds_landing_apart_and_ignores_repeats(spark, scratch):
    from seastate.schemas import BUOY_FEEDS
    from seastate.streaming import feeds
    from tests.test_feeds import MET, PULL, WAVE

    landing, out = os.path.join(scratch, "landing"), os.path.join(scratch, "out")

    def land(rows):
        spark.createDataFrame(rows, BUOY_FEEDS).write.mode("append").parquet(landing)

    land([(1, "46225", "txt", PULL, MET)])
    feeds.stream_buoy_feeds(spark, landing, out)
    assert feeds.read_stream_output(spark, out, "observations").count() == 0
    # The wave feed lands later, with a repeat of the met payload under a new id.
    land([(2, "46225", "spec", PULL, WAVE), (3, "46225", "txt", PULL, MET)])
    feeds.stream_buoy_feeds(spark, landing, out)
    feeds.stream_buoy_feeds(spark, landing, out)
    rows = feeds.read_stream_output(spark, out, "observations").collect()
    assert sorted(r["timestamp"].minute for r in rows) == [10, 40]
