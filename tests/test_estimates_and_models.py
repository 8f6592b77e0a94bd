"""Sketches, samples, models and the accuracy stream on small rows with known results."""

import datetime as dt
import os

from pyspark.sql import functions as F

from helpers import fc_row, obs_row, raw_fc, raw_obs, rows_of, stations, ts
from seastate.plans import accuracy, conditions, marts, models, silver, sites
from seastate.streaming import bronze_streams

LOADED = "2026-01-01"


def mart(spark, rows):
    return marts.surf_conditions(silver.latest_observations(raw_obs(spark, rows)))


def hours(first, n):
    return [str(ts(first) + dt.timedelta(hours=i)) for i in range(n)]


def test_error_quantiles_are_values_at_their_rank(spark):
    pairs = spark.range(1, 101).select(F.lit(3).alias("lead_time_hours"),
                                       (F.col("id") / 100).alias("wave_height_abs_error_m"))
    pairs = pairs.union(spark.sql("SELECT 3, CAST(NULL AS DOUBLE) UNION ALL SELECT 4, 7.0D"))
    assert rows_of(accuracy.error_quantiles_by_lead(pairs)) == [(3, 100, 0.5, 0.9), (4, 1, 7.0, 7.0)]


def test_height_percentiles_per_station(spark):
    rows = [obs_row("a", when, LOADED, wvht=float(i + 1)) for i, when in enumerate(hours("2025-01-01", 10))]
    rows += [obs_row("a", "2025-02-01", LOADED), obs_row("b", "2025-02-01", LOADED, wvht=2.0)]
    assert rows_of(conditions.wave_height_percentiles(mart(spark, rows))) == [
        ("a", 10, 1.0, 5.0, 9.0), ("b", 1, 2.0, 2.0, 2.0)]


def test_distinct_hours_count_each_hour_once(spark):
    rows = [obs_row("a", when[:14] + minute, LOADED) for when in hours("2025-01-01", 20) for minute in ("05", "50")]
    assert rows_of(conditions.distinct_observation_hours(raw_obs(spark, [*rows, obs_row("a", None, LOADED)]))) == [
        ("a", 40, 20)]


def test_stations_with_equal_climate_share_a_cluster(spark):
    rows = [obs_row(name, f"2025-{month:02d}-05", LOADED, wvht=height + month / 10)
            for name, height in (("a", 1.0), ("b", 1.1), ("c", 8.0), ("d", 8.1)) for month in range(1, 13)]
    found = {r["station_id"]: r for r in models.station_climate_clusters(mart(spark, rows), k=2).collect()}
    assert found["a"]["cluster"] == found["b"]["cluster"] != found["c"]["cluster"] == found["d"]["cluster"]
    assert {r["months_observed"] for r in found.values()} == {12}
    assert models.station_climate_clusters(mart(spark, [])).count() == 0


def test_nowcast_rows_hold_the_right_hours_and_forecast(spark):
    times = hours("2025-01-01", 6)
    obs = [obs_row("a", when, LOADED, wvht=float(i)) for i, when in enumerate(times)]
    fcs = [fc_row(1.0, 2.0, issued, times[4], LOADED, wave_height=height)
           for issued, height in ((times[0], 5.0), (times[3], 6.0), (times[4], 7.0))]
    found = models.nowcast_features(mart(spark, obs), silver.latest_forecasts(raw_fc(spark, fcs)),
                                    stations(spark, [("a", 1.0, 2.0)]))
    # At 03:00 the forecast issued at 04:00 is not known yet; other hours lack a forecast or a lag.
    assert [r.asDict() for r in found.collect()] == [
        {"station_id": "a", "hour": ts(times[3]), "h0": 3.0, "h1": 2.0, "h2": 1.0, "h3": 0.0, "label": 4.0,
         "fc_next": 6.0}]


def test_nowcast_learns_a_linear_sea(spark):
    times = hours("2025-01-01", 60)
    heights = [(i * 7 % 11) / 2 for i in range(60)]
    obs = [obs_row("a", when, LOADED, wvht=h) for when, h in zip(times, heights)]
    # The forecast is always twice the wave that comes.
    fcs = [fc_row(1.0, 2.0, "2024-12-31", when, LOADED, wave_height=2 * h) for when, h in zip(times, heights)]
    scores = models.wave_height_nowcast(mart(spark, obs), silver.latest_forecasts(raw_fc(spark, fcs)),
                                        stations(spark, [("a", 1.0, 2.0)]))
    found = {(r["model"], r["split"]): r for r in scores.collect()}
    assert len(found) == 6 and found["linear_regression", "test"]["rmse_m"] < 1e-6
    expected = [h for h in heights[-found["forecast", "test"]["rows"]:]]
    assert abs(found["forecast", "test"]["mae_m"] - sum(expected) / len(expected)) < 1e-9


def test_nearest_location_may_lie_in_another_band(spark):
    fcs = [fc_row(lat, lon, LOADED, LOADED, LOADED) for lat, lon in ((10.01, 5.0), (9.5, 9.0), (-60.0, 0.0))]
    found = sites.nearest_forecast_location(stations(spark, [("a", 9.99, 5.0), ("b", -20.0, 0.0)]), raw_fc(spark, fcs))
    assert {r[0]: r[1:3] for r in found.collect()} == {"a": (10.01, 5.0), "b": (10.01, 5.0)}


def test_streamed_accuracy_equals_a_full_run_after_corrections(spark, scratch):
    times = hours("2025-01-01 22:00", 4)
    fcs = raw_fc(spark, [fc_row(1.0, 2.0, "2025-01-01", when, LOADED, wave_height=3.0) for when in times])
    forecasts = marts.marine_forecasts(silver.latest_forecasts(fcs))
    known = stations(spark, [("a", 1.0, 2.0)])
    landing, state = os.path.join(scratch, "landing"), os.path.join(scratch, "state")
    waves = [[obs_row("a", when, "2025-02-01", wvht=1.0) for when in times],
             [obs_row("a", times[3][:14] + "30", "2025-02-02", wvht=2.0), obs_row("a", times[0], "2025-02-02", wvht=9.0),
              obs_row("a", None, "2025-02-02")]]
    for n in (1, 2):
        raw_obs(spark, waves[n - 1]).write.mode("append").parquet(landing)
        found = bronze_streams.stream_forecast_accuracy(spark, landing, forecasts, known, state)
        whole = accuracy.forecast_accuracy_by_site(forecasts, mart(spark, sum(waves[:n], [])), known)
        assert rows_of(found) == rows_of(whole) and found.count() == 3 + n
