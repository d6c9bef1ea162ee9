"""Clusters against k-means in Python's whole numbers over all distances."""

import hashlib
import math
import random

import numpy as np
import pytest
from pyspark.errors import PySparkException

from cityblotter.llm.centroid_clusters import centroid_clusters, chosen_pivots, nearest_centroids


def _clusters(rows, k, rounds, scale):
    kept = {i: [math.floor(scale * x) for x in v] for i, v in rows}
    order = sorted(kept, key=lambda i: hashlib.sha256(f"1:{i}".encode()).hexdigest())
    centroids = [kept[i] for i in order[:k]]
    far = lambda v, c: sum((a - b) ** 2 for a, b in zip(v, c, strict=True))
    nearest = lambda v: min((far(v, c), j) for j, c in enumerate(centroids))
    for _ in range(rounds):
        own = {}
        for v in kept.values():
            own.setdefault(nearest(v)[1], []).append(v)
        centroids = [[sum(x) // len(own[j]) for x in zip(*own[j], strict=True)] if j in own else c for j, c in enumerate(centroids)]
    return {i: nearest(v)[::-1] for i, v in kept.items()}, centroids


def test_clusters_equal_a_direct_version(spark):
    random.seed(2)
    middles = [[random.gauss(0, 1) for _ in range(6)] for _ in range(5)]
    rows = [(i, [float(np.float32(x + random.gauss(0, 0.2))) for x in random.choice(middles)]) for i in range(700)]
    rows += [(700 + i, rows[0][1]) for i in range(300)]  # copies
    rows += [(1000, [2_000_000.0] * 6), (1001, [-0.001] * 6)]
    odd = [(2000, None), (2001, []), (2002, [1.0] * 5), (2003, [None] * 6), (2004, [float("nan")] * 6), (2005, [float("-inf")] + [0.0] * 5)]
    table = spark.createDataFrame([(*r, 1) for r in rows + odd], "vec_id long, embedding array<float>, cluster int").repartition(4)
    vectors, centroids = centroid_clusters(table, dimensions=6, clusters=8)
    wanted, final = _clusters(rows, 8, 3, 64)
    assert {r.vec_id: (r.cluster, r.distance) for r in vectors.collect()} == wanted
    facts = centroids.collect()
    assert [r.centroid for r in sorted(facts, key=lambda r: r.cluster)] == final
    assert {r.inertia for r in facts} == {sum(d for _, d in wanted.values())}
    assert all(r.cluster_inertia == sum(d for c, d in wanted.values() if c == r.cluster) for r in facts)


def test_few_no_and_too_long_vectors(spark):
    schema = "vec_id long, embedding array<double>"
    few = centroid_clusters(spark.createDataFrame([(1, [0.5, 1.0]), (1, [0.5, 1.0]), (2, [3.0, 1.0])], schema), dimensions=2)
    assert few.vectors.count() == 3 and few.centroids.count() == 3
    none = centroid_clusters(spark.createDataFrame([(1, None)], schema), dimensions=2)
    assert none.vectors.count() == none.centroids.count() == 0
    with pytest.raises(PySparkException, match="beyond"):
        centroid_clusters(spark.createDataFrame([(1, [1e300, 1.0])], schema), dimensions=2)


def test_pivots_spare_most_distances_between_clear_clusters():
    random_ = np.random.default_rng(3)
    middles = random_.integers(-1000, 1000, (16, 64))
    values = middles[random_.integers(0, 16, 3000)] + random_.integers(-20, 20, (3000, 64))
    pivots = chosen_pivots(values[:256], 8)
    to_pivots = np.sqrt(np.square(values[:, None] - pivots).sum(-1))
    best, distance, computed = nearest_centroids(values, to_pivots, middles, pivots)
    every = np.square(values[:, None] - middles).sum(-1)
    assert np.array_equal(best, every.argmin(1)) and np.array_equal(distance, every.min(1))
    assert computed < 3 * len(values)  # of 16 a vector
