"""Which neighbouring buoy announces a station's waves, and how many hours ahead."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from seastate.functions import epoch_micros
from seastate.functions.time import MICROS_PER_HOUR
from seastate.plans.sites import EARTH_RADIUS_KM, haversine_km
from seastate.storage import cut_lineage

NEIGHBOURS = 3
MAX_LAG_HOURS = 48
LEAST_COMMON_HOURS = 48
#: Hours of a station that are compared at once.
BLOCK_HOURS = 512
#: Width of the first search cells, as a share of the Earth's radius (about 60 km).
FIRST_CELL = 0.01


def _cells(latitude: Column, longitude: Column, size: float) -> list[Column]:
    """Cell of a place in a grid of cubes around the unit sphere; it has no seam and no poles."""
    lat, lon = F.radians(latitude), F.radians(longitude)
    return [F.floor(x / size) for x in (F.cos(lat) * F.cos(lon), F.cos(lat) * F.sin(lon), F.sin(lat))]


def nearest_stations(stations: DataFrame, k: int = NEIGHBOURS) -> DataFrame:
    """``station_id``, ``neighbour_id``, ``distance_km``: the ``k`` other stations nearest to each.

    Equal distances go to the smaller id, and with fewer other stations there
    are fewer rows. A place compares itself with the places in its own cell and
    those around it; all that is nearer than a cell's width lies there. Places
    that find too little go on with cells four times as wide. Stations at one
    place are searched for once, and only its ``k + 1`` smallest ids can be among
    anyone's nearest, so a place shared by many stations does no harm.
    """
    rows = stations.select("station_id", "latitude", "longitude")
    first = Window.partitionBy("latitude", "longitude").orderBy("station_id")
    known = cut_lineage(rows.withColumn("_n", F.row_number().over(first)).where(F.col("_n") <= k + 1).drop("_n"))
    pending = cut_lineage(rows.select("latitude", "longitude").distinct())
    found, size = None, FIRST_CELL
    nearest = Window.partitionBy("latitude", "longitude").orderBy("distance_km", "neighbour_id")
    while True:
        last = size > 2  # the cells around any place then cover the sphere
        own = pending.select("*", *(c.alias(f"_c{i}") for i, c in enumerate(_cells(F.col("latitude"), F.col("longitude"), size))))
        for i in range(3):
            own = own.withColumn(f"_c{i}", F.explode(F.array(*(F.col(f"_c{i}") + step for step in (-1, 0, 1)))))
        others = known.select(F.col("station_id").alias("neighbour_id"), F.col("latitude").alias("_lat"),
                              F.col("longitude").alias("_lon"),
                              *(c.alias(f"_c{i}") for i, c in enumerate(_cells(F.col("latitude"), F.col("longitude"), size))))
        ranked = (own.join(others, ["_c0", "_c1", "_c2"])
                  .select("latitude", "longitude", "neighbour_id",
                          haversine_km(F.col("latitude"), F.col("longitude"), F.col("_lat"), F.col("_lon")).alias("distance_km"))
                  .withColumn("_rank", F.row_number().over(nearest)).where(F.col("_rank") <= k + 1))
        if not last:
            within = 2 * EARTH_RADIUS_KM * math.asin(size / 2) * (1 - 1e-9)
            enough = ranked.groupBy("latitude", "longitude").agg(
                F.count_if(F.col("distance_km") < within).alias("_near")).where(F.col("_near") == k + 1).drop("_near")
            ranked = ranked.join(enough, ["latitude", "longitude"])
        ranked = cut_lineage(ranked.drop("_rank"))
        found = ranked if found is None else found.unionByName(ranked)
        pending = cut_lineage(pending.join(ranked, ["latitude", "longitude"], "left_anti"))
        if last or pending.isEmpty():
            break
        size *= 4
    order = Window.partitionBy("station_id").orderBy("distance_km", "neighbour_id")
    return (rows.join(found, ["latitude", "longitude"]).where(F.col("station_id") != F.col("neighbour_id"))
            .withColumn("_rank", F.row_number().over(order)).where(F.col("_rank") <= k)
            .select("station_id", "neighbour_id", "distance_km"))


def _dense(hours: pa.Array, width: int) -> np.ndarray:
    """One row per list of (hour, height), with NaN for hours without a height."""
    out = np.full((len(hours), width), np.nan)
    row = np.repeat(np.arange(len(hours)), hours.value_lengths().to_numpy())
    at, height = (c.to_numpy(zero_copy_only=False) for c in hours.flatten().flatten())
    out[row, at] = height
    return out


_SUMS = ("n", "x", "y", "xx", "yy", "xy")
_ENDS = ("x_low", "x_high", "y_low", "y_high")


def _lagged_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For every lag the sums that a correlation needs, over one block of hours of a pair."""
    for batch in (b.slice(at, 128) for b in batches for at in range(0, b.num_rows, 128)):
        station, earlier = _dense(batch.column(2), BLOCK_HOURS), _dense(batch.column(3), BLOCK_HOURS + MAX_LAG_HOURS)
        for lag in range(MAX_LAG_HOURS + 1):
            x, y = station, earlier[:, MAX_LAG_HOURS - lag:MAX_LAG_HOURS - lag + BLOCK_HOURS]
            both = ~np.isnan(x) & ~np.isnan(y)
            some = both.any(1)
            x0, y0 = np.where(both, x, 0), np.where(both, y, 0)
            sums = [both.sum(1).astype(float), *(v.sum(1) for v in (x0, y0, x0 * x0, y0 * y0, x0 * y0))]
            ends = [f(np.where(both, v, fill), 1) for v in (x, y) for f, fill in ((np.min, np.inf), (np.max, -np.inf))]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:2], pa.array(np.full(len(x), lag, np.int32)), *map(pa.array, sums + ends)],
                ["station_id", "neighbour_id", "lag_hours", *_SUMS, *_ENDS]).filter(pa.array(some))


def upstream_wave_lag(hourly: DataFrame, stations: DataFrame) -> DataFrame:
    """For each station and each of its nearest neighbours, the lag that fits best.

    At a lag of L hours the station's height at an hour is compared with the
    neighbour's L hours earlier; the lag with the greatest correlation wins, the
    smallest of equals. A lag needs enough common hours and heights that vary on
    both sides; without any such lag the three results are NULL. ``hourly`` has
    one row per station and hour. Series are compared in blocks of hours whose
    sums add up, so no task holds a whole station.
    """
    pairs = cut_lineage(nearest_stations(stations))
    hour = (epoch_micros("hour") / MICROS_PER_HOUR).cast("long")
    heights = cut_lineage(hourly.where(F.col("mean_wave_height_m").isNotNull()).select(
        "station_id", F.floor(hour / BLOCK_HOURS).alias("block"), F.pmod(hour, F.lit(BLOCK_HOURS)).cast("int").alias("at"),
        F.col("mean_wave_height_m").alias("height")))
    listed = F.collect_list(F.struct("at", "height"))
    own = heights.groupBy("station_id", "block").agg(listed.alias("own"))
    # The last hours of a block also come before the next one.
    again = heights.where(F.col("at") >= BLOCK_HOURS - MAX_LAG_HOURS).select(
        "station_id", F.col("block") + 1, F.col("at") - BLOCK_HOURS, "height")
    earlier = (heights.union(again).withColumn("at", F.col("at") + MAX_LAG_HOURS)
               .groupBy(F.col("station_id").alias("neighbour_id"), "block").agg(listed.alias("earlier")))
    blocks = pairs.join(own, "station_id").join(earlier, ["neighbour_id", "block"]).select(
        "station_id", "neighbour_id", "own", "earlier")
    numbers = ", ".join(f"{c} double" for c in _SUMS + _ENDS)
    sums = (blocks.mapInArrow(_lagged_sums, f"station_id string, neighbour_id string, lag_hours int, {numbers}")
            .groupBy("station_id", "neighbour_id", "lag_hours")
            .agg(*(F.sum(c).alias(c) for c in _SUMS), *(F.min(c).alias(c) for c in _ENDS[::2]),
                 *(F.max(c).alias(c) for c in _ENDS[1::2]))
            .where((F.col("n") >= LEAST_COMMON_HOURS) & (F.col("x_low") < F.col("x_high")) & (F.col("y_low") < F.col("y_high"))))
    n = F.col("n")
    spread = lambda a: F.sqrt(n * F.col(a + a) - F.col(a) * F.col(a))
    correlation = (n * F.col("xy") - F.col("x") * F.col("y")) / (spread("x") * spread("y"))
    best = (sums.withColumn("correlation", correlation).groupBy("station_id", "neighbour_id")
            .agg(F.max(F.struct("correlation", (-F.col("lag_hours")).alias("sooner"), "n")).alias("best")))
    return pairs.join(best, ["station_id", "neighbour_id"], "left").select(
        "station_id", "neighbour_id", "distance_km", (-F.col("best.sooner")).alias("lag_hours"),
        F.col("best.correlation").alias("correlation"), F.col("best.n").cast("long").alias("common_hours"))
