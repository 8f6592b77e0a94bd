"""Exact search for the vectors with the largest inner products.

Each vector gets one more coordinate that brings all of them to the same
length; then the largest inner product is the smallest distance. Vectors are
keyed by their nearest pivot and the distance to it, and sorted by this key.
Around a pivot, a query starts at its own distance and takes in ring after
ring, inwards and outwards. The triangle inequality bounds what the next ring
can hold, and the search stops where that is worse than what it has.

Equal vectors are one entry of the index, which keeps as many of their ids as
a result may need.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from seastate.storage import cut_lineage

#: Pivots, the vectors they are chosen from, and rows of a ring.
PIVOTS, SAMPLE, RING = 64, 4096, 256
#: Queries that are sent to all tasks at once.
QUERY_BLOCK = 4096


def whole_numbers(vector: Column, scale: int = 256) -> Column:
    """Components times ``scale``, rounded down; NULL if one is missing or not finite."""
    numbers = F.transform(vector, lambda x: x.cast("double"))
    usable = F.forall(numbers, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.when(usable, F.transform(numbers, lambda x: F.floor(x * scale)))


def _matrix(vectors: list, width: int) -> np.ndarray:
    """Rows of equal width; shorter vectors are filled up with zeros."""
    rows = np.zeros((len(vectors), width))
    for row, vector in zip(rows, vectors):
        row[:len(vector)] = vector
    return rows


class _Best:
    """The best ``k`` results of a query so far: score, then smaller id."""

    def __init__(self, k: int, own: int, least: float):
        self.k, self.own, self.least, self.found = k, own, least, []

    def add(self, scores: np.ndarray, ids: list) -> None:
        for at in np.flatnonzero(scores >= self.least):
            self.found += [(-int(scores[at]), i) for i in ids[at] if i != self.own]
        if len(self.found) > self.k:
            self.found = sorted(self.found)[:self.k]
        if len(self.found) == self.k:
            self.least = max(self.least, -max(self.found)[0])


class Pivots:
    """Reference points, and the common length that all vectors are brought to."""

    def __init__(self, points: np.ndarray, length2: float):
        self.points, self.length2 = points, length2
        self.last = np.sqrt(np.maximum(0, length2 - (points ** 2).sum(1)))

    def distances(self, vectors: np.ndarray, query: bool = False) -> np.ndarray:
        """Distance of each vector to each pivot; a query's added coordinate is 0."""
        own = (vectors ** 2).sum(1)
        last = np.zeros(len(vectors)) if query else np.sqrt(np.maximum(0, self.length2 - own))
        near = vectors @ self.points.T + np.outer(last, self.last)
        return np.sqrt(np.maximum(0, (own + last ** 2)[:, None] + self.length2 - 2 * near))


def _search(pivots: Pivots, queries: tuple, pivot: int, reach: np.ndarray,
            vectors: np.ndarray, ids: list, best: list[_Best]) -> None:
    """Search the sorted vectors around one pivot for every query."""
    points, to_pivots = queries
    edges = np.arange(0, len(reach), RING)
    lows, highs = reach[edges], reach[np.minimum(edges + RING, len(reach)) - 1]
    for q, result in enumerate(best):
        at = to_pivots[q, pivot]
        gaps = np.maximum(0, np.maximum(lows - at, at - highs))
        # No score beyond a gap exceeds this; one unit covers rounding.
        bounds = ((points[q] ** 2).sum() + pivots.length2 - gaps ** 2) / 2 + 1
        for ring in np.argsort(gaps, kind="stable"):
            if bounds[ring] < result.least:
                break
            rows = slice(edges[ring], edges[ring] + RING)
            result.add(vectors[rows] @ points[q], ids[rows])


def top_inner_products(vectors: DataFrame, queries: DataFrame, k: int = 5, key: str = "vec_id",
                       vector: str = "vector") -> DataFrame:
    """``query_id``, ``rank``, ``vec_id``, ``score`` of each query's ``k`` best vectors.

    Vectors are arrays of whole numbers whose squared lengths stay below 2^53,
    so scores are exact. Equal scores go to the smaller id. A query is no
    result of its own; with fewer other vectors there are fewer results.
    NULL vectors take no part.
    """
    spark = vectors.sparkSession
    rows = vectors.select(F.col(key).alias("id"), F.col(vector).alias("v")).where("id is not null and v is not null")
    first = Window.partitionBy("v").orderBy("id")
    index = (rows.distinct().withColumn("place", F.row_number().over(first)).where(F.col("place") <= k + 1)
             .groupBy("v").agg(F.sort_array(F.collect_list("id")).alias("ids")))
    index = cut_lineage(index)
    total, width, length2 = index.agg(
        F.count("*"), F.max(F.size("v")),
        F.max(F.aggregate("v", F.lit(0.0), lambda s, x: s + x.cast("double") * x))).first()
    if not total:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score long")
    sample = index.orderBy(F.xxhash64("v")).limit(SAMPLE).collect()
    known = _matrix([r["v"] for r in sample], width)
    pivots = spark.sparkContext.broadcast(Pivots(known[:PIVOTS], length2))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            far = pivots.value.distances(_matrix(batch.column(0).to_numpy(zero_copy_only=False), width))
            nearest = far.argmin(1)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(nearest.astype(np.int32)),
                                              pa.array(far[np.arange(len(far)), nearest])],
                                             ["v", "ids", "pivot", "reach"])

    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    placed = cut_lineage(index.mapInArrow(place, "v array<long>, ids array<long>, pivot int, reach double")
                         .repartitionByRange(tasks, "pivot", "reach").sortWithinPartitions("pivot", "reach"))
    asked = cut_lineage(queries.select(F.col(key).alias("id"), F.col(vector).alias("v"))
                        .where("id is not null and v is not null").distinct())
    blocks = asked.count() // QUERY_BLOCK + 1
    found = None
    for block in range(blocks):
        own = asked.where(F.pmod(F.xxhash64("id"), F.lit(blocks)) == block).collect()
        if not own:
            continue
        points = _matrix([r["v"] for r in own], width)
        # The sample gives each query a score that its results reach at least.
        ranked = np.sort(points @ known.T, axis=1)[:, ::-1]  # one of them may be the query itself
        starts = ranked[:, k] if ranked.shape[1] > k else np.full(len(own), -np.inf)
        sent = spark.sparkContext.broadcast(
            ([r["id"] for r in own], points, pivots.value.distances(points, query=True), starts))

        def search(batches: Iterator[pa.RecordBatch], sent=sent) -> Iterator[pa.RecordBatch]:
            ids, points, far, starts = sent.value
            best = [_Best(k, i, least) for i, least in zip(ids, starts)]
            for batch in batches:
                around = batch.column(2).to_numpy()
                for pivot in np.unique(around):
                    a, b = np.searchsorted(around, [pivot, pivot + 1])
                    part = batch.slice(a, b - a)
                    _search(pivots.value, (points, far), pivot, part.column(3).to_numpy(),
                            _matrix(part.column(0).to_numpy(zero_copy_only=False), width),
                            part.column(1).to_pylist(), best)
            rows = [(i, other, -score) for i, b in zip(ids, best) for score, other in b.found]
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*rows)] if rows else
                                             [pa.array([], pa.int64())] * 3, ["query_id", "vec_id", "score"])

        part = placed.mapInArrow(search, "query_id long, vec_id long, score long")
        found = part if found is None else found.union(part)
    if found is None:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
