"""Clusters equal a plain search over all centroids, in exact whole numbers."""

import hashlib
import math

import numpy as np
import pytest

from skidex.llm import centroid_clusters
from skidex.llm.tables import load
from tests.conftest import data_dir


def plain(vectors, count, rounds, size, scale, first):
    """(vec_id, cluster, distance) and centroids, by comparing with every centroid."""
    points = [(i, [math.floor(scale * float(x)) for x in v]) for i, v in vectors
              if v is not None and len(v) == size and all(x is not None and math.isfinite(x) for x in v)]
    centroids = [p for _, p in sorted(points, key=lambda r: first(r[0]))[:count]]

    def nearest(point):
        return min((sum((a - b) ** 2 for a, b in zip(point, c)), i) for i, c in enumerate(centroids))

    for _ in range(rounds):
        groups = {}
        for _, point in points:
            groups.setdefault(nearest(point)[1], []).append(point)
        for i, members in groups.items():
            centroids[i] = [sum(x) // len(members) for x in zip(*members)]
    return sorted((i, nearest(p)[1], nearest(p)[0]) for i, p in points), centroids


@pytest.mark.parametrize("spread", [2, 1000])
def test_search_equals_comparing_all(spread):
    numbers = np.random.default_rng(spread)
    points, centroids = numbers.integers(-spread, spread, (3000, 5)), numbers.integers(-spread, spread, (17, 5))
    far = ((points[:, None] - centroids) ** 2).sum(axis=2)
    cluster, distance = centroid_clusters.nearest(points, centroids)
    assert (cluster == far.argmin(axis=1)).all() and (distance == far.min(axis=1)).all()


def test_embeddings_equal_plain_clusters(spark):
    rows = [(r["vec_id"], r["embedding"]) for r in load(spark, data_dir("sf0.001"), "embeddings").collect()]
    expected, centroids = plain(rows, 40, 5, 64, 256, lambda i: hashlib.sha256(f"2:{i}".encode()).hexdigest())
    found = centroid_clusters.vector_clusters(spark, data_dir("sf0.001")).collect()
    assert sorted((r["vec_id"], r["cluster"], r["distance"]) for r in found) == expected
    inertia = sum(r[2] for r in expected)
    for row in found:
        assert row["inertia"] == inertia
        assert row["cluster_inertia"] == sum(r[2] for r in expected if r[1] == row["cluster"])
        assert row["centroid_sha256"] == hashlib.sha256(",".join(map(str, centroids[row["cluster"]])).encode()).hexdigest()


def test_odd_vectors(spark):
    rows = [(1, [0.5, 0.5]), (2, [0.5, 0.5]), (2, [0.5, 0.5]), (3, None), (4, []), (5, [1.0, None]), (6, [float("nan"), 0.0]),
            (7, [float("-inf"), 0.0]), (8, [-0.1, 0.9]), (9, [1.0, 2.0, 3.0])]
    vectors = spark.createDataFrame([(*r, "x") for r in rows], "vec_id long, embedding array<double>, cluster string")
    found, centroids = centroid_clusters.clustered(vectors, count=3, size=2)
    assert sorted(r["vec_id"] for r in found.collect()) == [1, 2, 2, 8]
    assert len(centroids) == 3
    none, centroids = centroid_clusters.clustered(vectors.limit(0), size=2)
    assert none.count() == 0 and len(centroids) == 0
    large = spark.createDataFrame([(1, [1e30, 0.0])], "vec_id long, embedding array<double>")
    with pytest.raises(Exception, match="component beyond"):
        centroid_clusters.clustered(large, size=2)
