"""Exact k-means over whole-number vectors that skips most distance computations.

Every vector keeps a lower bound of its distance to all centroids but its own.
When centroids move, the bound must be loosened by what they may have come
closer. That is less than the full drift: the vectors of a cluster lie in a
sphere, and in the plane through its centre and the path of another centroid,
that centroid comes closer to them by its drift times the cosine of the angle at
which the sphere lies off its path, at most. Only vectors whose own distance no
longer stays below the bound are compared with all centroids.

Each round writes its state as Parquet, so a lost executor repeats one round.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seastate.llm.sums import group_sums, matrix
from seastate.storage import new_run_dir

#: Relative room for rounding in comparisons of bounds.
ROUNDING = 1e-9


def loosening(before: np.ndarray, after: np.ndarray, radii: np.ndarray) -> np.ndarray:
    """For each cluster, what any other centroid may have come closer to its vectors.

    ``before`` and ``after`` are the centroids, and ``radii`` the distances of
    the clusters' farthest vectors from ``before``. Seen from the middle of a
    centroid's path, a point at an angle to the path gains the path's length
    times the angle's cosine at most, because its distances to both ends add up
    to at least twice that to the middle.
    """
    paths, middles = after - before, (after + before) / 2
    drift = np.sqrt((paths ** 2).sum(1))
    to = before[:, None] - middles
    away = np.sqrt((to ** 2).sum(2))
    with np.errstate(divide="ignore", invalid="ignore"):
        angle = np.arccos(np.clip((to * paths).sum(2) / (away * drift), -1, 1))
        sphere = np.arcsin(np.minimum(1, radii[:, None] / away))
    gain = drift * np.maximum(0, np.cos(np.maximum(0, angle - sphere)))
    gain = np.where(drift == 0, 0, np.where(radii[:, None] >= away, drift, gain))
    np.fill_diagonal(gain, 0)
    return gain.max(1)


def assign(points: np.ndarray, own: np.ndarray, bound: np.ndarray, centroids: np.ndarray
           ) -> tuple[np.ndarray, np.ndarray, np.ndarray, int]:
    """Nearest centroid, squared distance and new bound of each point, and how many were compared with all."""
    distance = ((points - centroids[own]) ** 2).sum(1)
    unsure = np.flatnonzero(np.sqrt(distance) * (1 + ROUNDING) >= bound * (1 - ROUNDING))
    own, bound = own.copy(), bound.copy()
    some = points[unsure]
    far = (some ** 2).sum(1)[:, None] + (centroids ** 2).sum(1) - 2 * some @ centroids.T
    own[unsure] = far.argmin(1)
    distance[unsure] = far.min(1)
    far[np.arange(len(far)), own[unsure]] = np.inf
    bound[unsure] = np.sqrt(far.min(1))
    return own, distance, bound, len(unsure)


def cluster(vectors: DataFrame, clusters: int = 16, rounds: int = 3, seed: int = 1, key: str = "vec_id",
            vector: str = "vector") -> DataFrame:
    """``key``, ``cluster``, ``distance``, ``cluster_inertia``, ``inertia``, ``centroid`` of each vector.

    Vectors are arrays of whole numbers, all of one width, whose squared lengths
    stay below 2^50, so that distances are exact. NULL vectors take no part. The
    first centroids are the vectors whose ids, behind ``seed`` and a colon, have
    the smallest SHA-256 digests; with fewer vectors there are fewer clusters.
    Each round assigns all vectors, equal distances to the smaller number, and
    moves the centroids to the means, rounded down; an empty cluster's stays.
    Repeated rows count each time, and a NULL id is treated as an empty one.
    ``distance`` is squared, and the inertias are its sums over a cluster and
    over all.
    """
    spark = vectors.sparkSession
    rows = vectors.select(F.col(key).alias("id"), F.col(vector).alias("v")).where("v is not null")
    kind = rows.schema["id"].dataType.simpleString()
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("id").cast("string"), F.lit(""))), 256)
    first = [r["v"] for r in rows.orderBy(digest, "v").limit(clusters).collect()]
    if not first:
        return spark.createDataFrame([], f"{key} {kind}, cluster int, distance long, cluster_inertia long, "
                                         "inertia long, centroid array<long>")
    centroids, width = np.array(first, np.float64), len(first[0])
    folder = new_run_dir(spark, "vector-clusters")
    state = rows.withColumns({"cluster": F.lit(0), "distance": F.lit(0).cast("long"), "bound": F.lit(float("-inf"))})
    loose = np.zeros(len(first))
    for turn in range(rounds + 1):
        sent = spark.sparkContext.broadcast((centroids, loose))

        def step(batches: Iterator[pa.RecordBatch], sent=sent) -> Iterator[pa.RecordBatch]:
            centroids, loose = sent.value
            for batch in batches:
                own = batch.column(2).to_numpy()
                own, distance, bound, _ = assign(matrix(batch.column(1), width), own,
                                                 batch.column(4).to_numpy() - loose[own], centroids)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0), batch.column(1), pa.array(own.astype(np.int32)),
                     pa.array(distance.astype(np.int64)), pa.array(bound)], batch.schema.names)

        path = os.path.join(folder, str(turn))
        state.mapInArrow(step, state.schema).write.parquet(path)
        state = spark.read.parquet(path)
        found = group_sums(state, len(first), width,
                           lambda b: [(b.column(2).to_numpy(), matrix(b.column(1), width), b.column(3).to_numpy())])
        if turn < rounds:
            moved = centroids.copy()
            for number, group in found.items():
                moved[number] = group.means()
            radii = np.sqrt([found[i].largest if i in found else 0 for i in range(len(first))])
            loose = loosening(centroids, moved, radii * (1 + ROUNDING))
            centroids = moved
    inertia = sum(group.total for group in found.values())
    ends = spark.createDataFrame(
        [(i, group.total, inertia, [int(x) for x in centroids[i]]) for i, group in found.items()],
        "cluster int, cluster_inertia long, inertia long, centroid array<long>")
    return (state.join(F.broadcast(ends), "cluster")  # one row for each cluster
            .select(F.col("id").alias(key), "cluster", "distance", "cluster_inertia", "inertia", "centroid"))
