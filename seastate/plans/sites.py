"""Matching stations to forecast locations."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seastate.storage import cut_lineage

# Mean Earth radius for great-circle distances, km.
EARTH_RADIUS_KM = 6371.0


def haversine_km(lat1, lon1, lat2, lon2) -> F.Column:
    """Great-circle distance on a sphere of radius ``EARTH_RADIUS_KM``."""
    p1, p2 = F.radians(lat1), F.radians(lat2)
    dp, dl = p2 - p1, F.radians(lon2) - F.radians(lon1)
    a = F.pow(F.sin(dp / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dl / 2), 2)
    return F.lit(2 * EARTH_RADIUS_KM) * F.asin(F.least(F.lit(1.0), F.sqrt(a)))


def forecast_locations(raw_fc: DataFrame) -> DataFrame:
    return raw_fc.select("latitude", "longitude").distinct()


def nearest_forecast_location(stations: DataFrame, raw_fc: DataFrame,
                              band_degrees: float = 1.0) -> DataFrame:
    """Each station's nearest forecast location by great-circle distance.

    Candidates are bucketed into latitude bands. A station first compares
    itself with candidates of nearby bands only; the result is final once
    the best distance is below the distance to the nearest band not yet
    searched (a latitude gap bounds the great-circle distance from below).
    Stations not yet decided widen their search, doubling the band radius,
    until every latitude is covered -- so the answer is exact, and no
    station-by-location cross product is ever formed when candidates lie
    near. Ties go to the smaller latitude, then the smaller longitude.
    """
    # Stored once: every round of the search reads them.
    cands = (cut_lineage(forecast_locations(raw_fc))
             .select(F.floor(F.col("latitude") / band_degrees).cast("int").alias("_band"),
                     F.col("latitude").alias("_clat"), F.col("longitude").alias("_clon")))
    pending = stations.select("station_id", F.col("latitude").alias("_slat"),
                              F.col("longitude").alias("_slon")).withColumn(
        "_band", F.floor(F.col("_slat") / band_degrees).cast("int"))
    bands_total = int(math.ceil(180.0 / band_degrees)) + 1
    results = []
    k = 0
    while True:
        lo_edge = (F.col("_band") - k) * band_degrees
        hi_edge = (F.col("_band") + k + 1) * band_degrees
        margin_deg = F.least(
            F.when(lo_edge <= -90, F.lit(float("inf"))).otherwise(F.col("_slat") - lo_edge),
            F.when(hi_edge > 90, F.lit(float("inf"))).otherwise(hi_edge - F.col("_slat")))
        bound_km = F.radians(margin_deg) * EARTH_RADIUS_KM
        searched = (pending.withColumn("_bound", bound_km)
                    .withColumn("_cb", F.explode(F.sequence(F.col("_band") - k,
                                                            F.col("_band") + k)))
                    .join(cands.withColumnRenamed("_band", "_cb"), "_cb"))
        best = (searched.withColumn("_d", haversine_km("_slat", "_slon", "_clat", "_clon"))
                .groupBy("station_id", "_bound")
                .agg(F.min(F.struct("_d", "_clat", "_clon")).alias("_b")))
        last = k >= bands_total
        done = cut_lineage(best if last else best.where(F.col("_b._d") < F.col("_bound")))
        results.append(done.select("station_id", F.col("_b._clat").alias("latitude"),
                                   F.col("_b._clon").alias("longitude"),
                                   F.col("_b._d").alias("distance_km")))
        if last:
            break
        pending = cut_lineage(
            pending.join(done.select("station_id"), "station_id", "left_anti"))
        if pending.isEmpty():
            break
        k = 2 * k + 1
    out = results[0]
    for r in results[1:]:
        out = out.unionByName(r)
    return out


def unmatched_forecast_locations(raw_fc: DataFrame, stations: DataFrame) -> DataFrame:
    """Forecast locations with no station at exactly their coordinates."""
    locs = (raw_fc.groupBy("latitude", "longitude")
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.count_distinct("forecast_issued_at").alias("issues")))
    return locs.join(stations.select("latitude", "longitude"), ["latitude", "longitude"],
                     "left_anti")


def stations_without_forecasts(stations: DataFrame, raw_obs: DataFrame,
                               raw_fc: DataFrame) -> DataFrame:
    """Stations whose exact coordinates never occur among forecasts, with their
    bronze observation counts."""
    lonely = stations.select("station_id", "latitude", "longitude").join(
        forecast_locations(raw_fc), ["latitude", "longitude"], "left_anti")
    counts = raw_obs.groupBy("station_id").agg(F.count(F.lit(1)).alias("observations"))
    return (lonely.join(counts, "station_id", "left")
            .select("station_id", "latitude", "longitude",
                    F.coalesce(F.col("observations"), F.lit(0)).alias("observations")))


NEAREST_FORECAST_LOCATION_SQL = """
WITH c AS (SELECT DISTINCT latitude, longitude FROM raw_marine_forecasts),
d AS (
  SELECT s.station_id, c.latitude, c.longitude,
    2 * 6371.0 * asin(least(1.0, sqrt(
      pow(sin((radians(c.latitude) - radians(s.latitude)) / 2), 2)
      + cos(radians(s.latitude)) * cos(radians(c.latitude))
        * pow(sin((radians(c.longitude) - radians(s.longitude)) / 2), 2)))) AS distance_km
  FROM stations s, c)
SELECT station_id, latitude, longitude, distance_km FROM (
  SELECT *, row_number() OVER (PARTITION BY station_id
                               ORDER BY distance_km, latitude, longitude) AS rn FROM d) r
WHERE rn = 1
"""

UNMATCHED_FORECAST_LOCATIONS_SQL = """
SELECT f.latitude, f.longitude, count(*) AS rows,
  count(DISTINCT f.forecast_issued_at) AS issues
FROM raw_marine_forecasts f
WHERE NOT EXISTS (SELECT 1 FROM stations s
                  WHERE s.latitude = f.latitude AND s.longitude = f.longitude)
GROUP BY 1, 2
"""

STATIONS_WITHOUT_FORECASTS_SQL = """
SELECT s.station_id, s.latitude, s.longitude,
  (SELECT count(*) FROM raw_buoy_observations o WHERE o.station_id = s.station_id)
    AS observations
FROM stations s
WHERE NOT EXISTS (SELECT 1 FROM raw_marine_forecasts f
                  WHERE f.latitude = s.latitude AND f.longitude = s.longitude)
"""
