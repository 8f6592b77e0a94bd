"""Clustering and compression of vectors against plain versions. All vectors are made up for the tests."""

import hashlib

import numpy as np
import pytest

from seastate.llm import vector_clusters, vector_codes

VECTORS = "vec_id long, vector array<long>, cluster string"


def table(spark, vectors, first=0):
    rows = [(i + first, None if v is None else [int(x) for x in v], "extra") for i, v in enumerate(vectors)]
    return spark.createDataFrame(rows, VECTORS).repartition(3)


def squared(points, others):
    return ((points[:, None] - others) ** 2).sum(2)


def test_loosening_covers_every_point_of_the_sphere_and_stays_below_the_drift():
    rng = np.random.default_rng(1)
    less = 0
    for _ in range(200):
        before = rng.normal(size=(5, 3)) * 10
        after = before + rng.normal(size=(5, 3)) * rng.choice([0, 0.5, 5], size=(5, 1))
        radii = rng.uniform(0, 8, 5)
        found = vector_clusters.loosening(before, after, radii)
        drift = np.sqrt(((after - before) ** 2).sum(1))
        for i in range(5):
            ways = rng.normal(size=(400, 3))
            points = before[i] + ways / np.sqrt((ways ** 2).sum(1))[:, None] * radii[i] * rng.uniform(0, 1, (400, 1)) ** 0.2
            nearer = np.sqrt(squared(points, before)) - np.sqrt(squared(points, after))
            others = np.arange(5) != i
            assert nearer[:, others].max() <= found[i] + 1e-9
            assert found[i] <= drift[others].max() + 1e-9
            less += found[i] < 0.9 * drift[others].max()
    assert less > 300


def plain_clusters(ids, vectors, k, rounds):
    order = sorted(range(len(ids)), key=lambda i: hashlib.sha256(f"1:{ids[i]}".encode()).hexdigest())
    centroids = vectors[order[:k]].copy()
    for turn in range(rounds + 1):
        far = squared(vectors, centroids)
        own = far.argmin(1)
        if turn < rounds:
            for c in set(own.tolist()):
                centroids[c] = vectors[own == c].sum(0) // (own == c).sum()
    return own, far.min(1), centroids


@pytest.mark.parametrize("spread", [3, 40])
def test_clusters_equal_plain_k_means(spark, spread):
    rng = np.random.default_rng(spread)
    vectors = np.floor(rng.normal(size=(600, 4)) * spread + rng.choice([0, 90], (600, 1))).astype(int)
    vectors[100:160] = vectors[3]  # copies and many equal distances
    own, distance, centroids = plain_clusters(range(600), vectors, 7, 5)
    found = vector_clusters.cluster(table(spark, [*vectors, None]), 7, 5).collect()
    assert len(found) == 600
    for row in found:
        i = row["vec_id"]
        assert (row["cluster"], row["distance"]) == (own[i], distance[i])
        assert row["cluster_inertia"] == distance[own == own[i]].sum() and row["inertia"] == distance.sum()
        assert row["centroid"] == centroids[own[i]].tolist()


def test_bounds_spare_most_comparisons():
    rng = np.random.default_rng(2)
    homes = rng.normal(size=(8, 5)) * 100
    points = np.floor(np.repeat(homes, 100, 0) + rng.normal(size=(800, 5)) * 4)
    before = np.floor(homes + 3)
    own, distance, bound, compared = vector_clusters.assign(points, np.zeros(800, int), np.full(800, -np.inf), before)
    radii = np.array([np.sqrt(distance[own == c].max()) for c in range(8)])
    after = np.array([np.floor(points[own == c].mean(0)) for c in range(8)])
    bound = bound - vector_clusters.loosening(before, after, radii)[own]
    again = vector_clusters.assign(points, own, bound, after)
    assert compared == 800 and again[3] < 80 and (again[0] == squared(points, after).argmin(1)).all()


def test_few_or_no_vectors_to_cluster(spark):
    assert vector_clusters.cluster(table(spark, [None])).count() == 0
    found = vector_clusters.cluster(table(spark, [(1, 2), (9, 9)])).collect()
    assert len({r["cluster"] for r in found}) == 2 and {r["inertia"] for r in found} == {0}


def plain_codes(vectors, parts, k, rounds):
    codes, error = [], 0
    books = []
    for part in np.split(vectors, parts, axis=1):
        book = part[:k].copy()
        for _ in range(rounds):
            own = squared(part, book).argmin(1)
            for e in set(own.tolist()):
                book[e] = part[own == e].sum(0) // (own == e).sum()
        codes.append(squared(part, book).argmin(1))
        error = error + squared(part, book).min(1)
        books.append(book.tolist())
    return np.stack(codes, 1), error, books


@pytest.mark.parametrize("spread", [2, 500])
def test_codes_equal_a_plain_search(spark, spread):
    rng = np.random.default_rng(spread)
    vectors = np.floor(rng.normal(size=(500, 12)) * spread).astype(int)
    vectors[30:60] = vectors[1]
    codes, error, books = plain_codes(vectors, 4, 9, 3)
    found, learnt = vector_codes.encode(table(spark, [*vectors, None], 5), 4, 9, 3, keep=["cluster"])
    rows = found.collect()
    assert learnt == books and len(rows) == 500 and found.columns == ["vec_id", "cluster", "codes", "error"]
    for row in rows:
        assert row["codes"] == codes[row["vec_id"] - 5].tolist() and row["error"] == error[row["vec_id"] - 5]


def test_few_or_no_vectors_to_compress(spark):
    found, books = vector_codes.encode(table(spark, [None]))
    assert found.count() == 0 and books == []
    found, books = vector_codes.encode(table(spark, [range(8), range(3, 11)]))
    assert {r["error"] for r in found.collect()} == {0} and len(books[0]) == 2
    with pytest.raises(ValueError, match="8 equal parts"):
        vector_codes.encode(table(spark, [(1, 2, 3)]))
