"""Snapshot files to bronze: drift, empty folders, reloads and round trips."""

import datetime as dt
import os

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from seastate.plans import pipelines
from seastate.sources import bronze, snapshots
from seastate.sources.tables import read_table

UTC = dt.timezone.utc


def _write(folder, name, columns):
    os.makedirs(folder, exist_ok=True)
    pq.write_table(pa.table(columns), os.path.join(folder, name))


def test_files_with_drifting_types_and_missing_columns_all_load(spark, scratch):
    t = pa.array([dt.datetime(2024, 1, 15, 10, 10, tzinfo=UTC)] * 2, pa.timestamp("us", "UTC"))
    _write(scratch, "buoy_46225_20240115T113000Z.parquet",
           {"timestamp": t, "MWD": pa.array([270, 271], pa.int64()), "DPD": [1.0, 2.0]})
    _write(scratch, "buoy_46225_20240115T123000Z.parquet",
           {"timestamp": t, "MWD": pa.array([272.5, 273.5], pa.float64())})
    _write(scratch, "buoy_46226_20240115T133000Z.parquet", {"timestamp": t, "WVHT": [1.0, 2.0]})
    _write(scratch, "other_file.parquet", {"x": [1]})
    snap = snapshots.read_observation_snapshot_folder(spark, scratch)
    rows = snapshots.observation_bronze_rows(snap, "2024-02-01 00:00:00").collect()
    assert len(rows) == 6
    assert dict(snapshots.observation_bronze_rows(snap, "2024-02-01").dtypes)["mwd"] == "double"
    by_file = {(r["_source_file"], r["_source_row"]): r for r in rows}
    first = by_file[("buoy_46225_20240115T113000Z.parquet", 1)]
    assert first["mwd"] == 271.0 and first["station_id"] == "46225"
    assert first["timestamp"] == dt.datetime(2024, 1, 15, 10, 10)
    assert by_file[("buoy_46226_20240115T133000Z.parquet", 0)]["mwd"] is None


def test_many_files_are_read_by_several_tasks(spark, scratch):
    for i in range(60):
        t = pa.array([dt.datetime(2024, 1, 15, 10, m) for m in range(i % 4)], pa.timestamp("us"))
        heights = pa.array([i] * (i % 4), pa.int32() if i % 2 else pa.float32())
        _write(scratch, f"buoy_{i:05d}_20240115T113000Z.parquet", {"timestamp": t, "WVHT": heights})
    spark.conf.set("spark.sql.files.openCostInBytes", str(64 << 20))
    try:
        snap = snapshots.read_observation_snapshot_folder(spark, scratch)
        tasks = snap.select(F.spark_partition_id()).distinct().count()
        rows = snapshots.observation_bronze_rows(snap, "2024-02-01").collect()
    finally:
        spark.conf.unset("spark.sql.files.openCostInBytes")
    assert tasks > 4
    assert {(r["station_id"], r["_source_row"], r["wvht"], r["timestamp"].minute) for r in rows} == {
        (f"{i:05d}", m, float(i), m) for i in range(60) for m in range(i % 4)}


def test_file_without_known_columns_gives_empty_rows(spark, scratch):
    _write(scratch, "buoy_46225_20240115T113000Z.parquet", {"unknown": [1, 2, 3]})
    rows = snapshots.read_observation_snapshot_folder(spark, scratch).collect()
    assert sorted(r["_source_row"] for r in rows) == [0, 1, 2] and rows[0]["WVHT"] is None


def test_folder_without_snapshots_gives_zero_rows(spark, scratch):
    _write(scratch, "unrelated.parquet", {"x": [1]})
    assert snapshots.read_forecast_snapshot_folder(spark, scratch).count() == 0


def test_forecast_issue_time_comes_from_file_name(spark, scratch):
    t = pa.array([dt.datetime(2024, 1, 15, 10, tzinfo=UTC)], pa.timestamp("us", "UTC"))
    _write(scratch, "marine_20240114T103000Z.parquet",
           {"latitude": [32.9], "longitude": [-117.4], "timestamp": t, "wave_height": [1.2]})
    snap = snapshots.read_forecast_snapshot_folder(spark, scratch)
    r = snapshots.forecast_bronze_rows(snap, "2024-02-01 00:00:00").first()
    assert r["forecast_issued_at"] == dt.datetime(2024, 1, 14, 10, 30)
    assert r["valid_time"] == dt.datetime(2024, 1, 15, 10) and r["wind_wave_height"] is None


def test_landed_rows_load_and_reload_appends_again(spark, small_dir, scratch):
    landed = read_table(spark, small_dir, "buoy_snapshots")
    first = pipelines.load_observation_snapshot_rows(landed, scratch, "2026-04-02 00:00:00")
    n = landed.count()
    assert first.count() == n
    pipelines.load_observation_snapshot_rows(landed, scratch, "2026-04-03 00:00:00")
    assert bronze.read_bronze(spark, scratch, "raw_buoy_observations").count() == 2 * n
    # Positions restart at 0 in every source file and are unique within it.
    pos = first.groupBy("_source_file").agg(F.min("_source_row").alias("lo"),
                                            F.max("_source_row").alias("hi"),
                                            F.count(F.lit(1)).alias("n"))
    assert pos.where((F.col("lo") != 0) | (F.col("hi") != F.col("n") - 1)).count() == 0


def test_landed_row_positions_follow_storage_order(spark, small_dir):
    path = os.path.join(small_dir, "buoy_snapshots.parquet")
    table = pq.read_table(path, columns=["source_file", "WVHT"]).to_pandas()
    table["pos"] = table.groupby("source_file").cumcount()
    want = {(f, p): w for f, p, w in zip(table.source_file, table.pos, table.WVHT)}
    rows = snapshots.observation_bronze_rows(
        snapshots.rows_with_file_position(read_table(spark, small_dir, "buoy_snapshots")),
        "2026-04-02").select("_source_file", "_source_row", "wvht").collect()
    for r in rows:
        w = want[(r["_source_file"], r["_source_row"])]
        assert (r["wvht"] is None and w != w) or r["wvht"] == w


def test_snapshot_round_trip_keeps_every_row(spark, small_dir, scratch):
    feeds = read_table(spark, small_dir, "buoy_feeds")
    ingested = pipelines.ingest_buoy_feeds(feeds, scratch)
    assert {"parsed_lines", "feed_rejects", "observation_snapshots",
            "pull_row_counts"} <= set(os.listdir(scratch))
    from seastate.sources import buoy_text

    direct = buoy_text.ingest_buoy_feeds(feeds)
    assert ingested.exceptAll(direct).count() == 0 and direct.exceptAll(ingested).count() == 0
