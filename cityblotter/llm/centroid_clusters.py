"""K-means in whole numbers, with a table of pivot distances that spares most comparisons.

Every vector's distances to a few fixed pivots are computed and stored once.  By the
triangle inequality, a vector and a centroid are at least as far apart as their
distances to any pivot differ.  In every round a vector is compared with its most
promising centroids only, until no other can be as near.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cityblotter.operators.storage import stored

PIVOTS = 8
# Vectors from which the pivots are chosen.
PIVOT_CANDIDATES = 256
# Largest component in whole numbers; squared distances of longer vectors would exceed 64 bits.
LARGEST = 1 << 27


class Clusters(NamedTuple):
    """``vectors``: id, ``cluster`` and squared ``distance``; ``centroids``: ``cluster``,
    ``centroid``, ``cluster_inertia`` and ``inertia``, one row per cluster."""

    vectors: DataFrame
    centroids: DataFrame


def _squared(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.square(a - b).sum(axis=-1)


def chosen_pivots(candidates: np.ndarray, count: int) -> np.ndarray:
    """Up to ``count`` of the candidates, each as far as possible from those before it."""
    chosen = [0]
    nearest = _squared(candidates, candidates[0])
    while len(chosen) < count and nearest.max() > 0:
        chosen.append(int(nearest.argmax()))
        nearest = np.minimum(nearest, _squared(candidates, candidates[chosen[-1]]))
    return candidates[chosen]


def nearest_centroids(
    values: np.ndarray, to_pivots: np.ndarray, centroids: np.ndarray, pivots: np.ndarray
) -> tuple[np.ndarray, np.ndarray, int]:
    """Each vector's nearest centroid (of equal ones the first), the squared distance, and how many distances were computed."""
    between = np.sqrt(_squared(centroids[:, None], pivots[None]))
    bound = np.zeros((len(values), len(centroids)))
    for i in range(len(pivots)):
        np.maximum(bound, np.abs(to_pivots[:, i, None] - between[None, :, i]), out=bound)
    # Square roots are rounded; what may be nearer by that much isn't ruled out.
    bound -= 1e-12 * (to_pivots.max(initial=0) + between.max(initial=0))
    best, distance = np.full(len(values), len(centroids)), np.full(len(values), np.iinfo(np.int64).max)
    open_rows, computed = np.arange(len(values)), 0
    while len(open_rows):
        tried = bound[open_rows].argmin(axis=1)
        found = _squared(values[open_rows], centroids[tried])
        computed += len(open_rows)
        nearer = (found < distance[open_rows]) | ((found == distance[open_rows]) & (tried < best[open_rows]))
        best[open_rows[nearer]], distance[open_rows[nearer]] = tried[nearer], found[nearer]
        bound[open_rows, tried] = np.inf
        open_rows = open_rows[bound[open_rows].min(axis=1) <= np.sqrt(distance[open_rows])]
    return best, distance, computed


def _matrix(column: pa.Array, kind: type) -> np.ndarray:
    return column.flatten().to_numpy().astype(kind).reshape(len(column), -1)


def whole_vectors(vectors: DataFrame, id_column: str, vector_column: str, dimensions: int, scale: int) -> DataFrame:
    """``id`` and ``values``, the components times ``scale`` rounded down, of all complete vectors."""
    x = F.col(vector_column)
    finite = F.forall(x, lambda v: F.coalesce(~F.isnan(v) & (F.abs(v) < float("inf")), F.lit(False)))
    whole = lambda v: F.floor(v.cast("double") * scale)
    fits = lambda v: F.when(F.abs(whole(v)) <= LARGEST, whole(v).cast("int")).otherwise(
        F.raise_error(F.lit(f"a component is beyond {LARGEST // scale}")).cast("int")
    )
    rows = vectors.where((F.size(x) == dimensions) & finite)
    return rows.select(F.col(id_column).alias("id"), F.transform(x, fits).alias("values"))


def _with_pivot_distances(pivots: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = _matrix(batch.column("values"), np.int64)
            far = np.stack([np.sqrt(_squared(values, p)) for p in pivots], axis=1)
            lists = pa.ListArray.from_arrays(np.arange(0, far.size + 1, len(pivots), dtype=np.int32), pa.array(far.ravel()))
            yield pa.record_batch([batch.column("id"), batch.column("values"), lists], ["id", "values", "to_pivots"])

    return run


def _assigned(centroids: np.ndarray, pivots: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values, far = _matrix(batch.column("values"), np.int64), _matrix(batch.column("to_pivots"), np.float64)
            cluster, distance, _ = nearest_centroids(values, far, centroids, pivots)
            yield pa.record_batch([batch.column("id"), pa.array(cluster.astype(np.int32)), pa.array(distance)], ["id", "cluster", "distance"])

    return run


def _sums(centroids: np.ndarray, pivots: np.ndarray):
    """One row per task and cluster: the number and the sum of its vectors."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, sums = np.zeros(len(centroids), np.int64), np.zeros(centroids.shape, np.int64)
        for batch in batches:
            values, far = _matrix(batch.column("values"), np.int64), _matrix(batch.column("to_pivots"), np.float64)
            cluster, _, _ = nearest_centroids(values, far, centroids, pivots)
            counts += np.bincount(cluster, minlength=len(centroids))
            for i in np.unique(cluster):
                sums[i] += values[cluster == i].sum(axis=0)
        found = np.flatnonzero(counts)
        yield pa.record_batch([pa.array(found, pa.int32()), pa.array(counts[found]), pa.array(list(sums[found]), pa.list_(pa.int64()))], ["cluster", "n", "sums"])

    return run


def centroid_clusters(
    vectors: DataFrame,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    dimensions: int = 64,
    scale: int = 64,
    clusters: int = 16,
    rounds: int = 3,
    pivots: int = PIVOTS,
    seed: int = 1,
) -> Clusters:
    """Cluster vectors around ``clusters`` centroids by ``rounds`` rounds of k-means.

    Components are multiplied by ``scale`` and rounded down, so every result is exact
    and the same on every cluster.  The vectors whose hashed ids come first are the first
    centroids.  Distances are squared; of equally near centroids the first is taken;
    a centroid without vectors stays where it is.

    Vectors that are NULL, have another number of components or hold one that is NULL,
    NaN or infinite get no row.  A component beyond two million (2**27 / ``scale``) raises an
    error.  Rows with equal ids are vectors of their own.  With fewer vectors than
    ``clusters``, each is a centroid; an empty table gives empty ones.
    """
    session = vectors.sparkSession
    whole = whole_vectors(vectors, id_column, vector_column, dimensions, scale)
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("id").cast("string")), 256)
    first = whole.orderBy(order, "values").limit(max(clusters, PIVOT_CANDIDATES)).collect()
    first = np.array([r["values"] for r in first], np.int64).reshape(-1, dimensions)
    kind = dict(whole.dtypes)["id"]
    if not len(first):
        empty = whole.select(F.col("id").alias(id_column), F.lit(0).alias("cluster"), F.lit(0).cast("long").alias("distance"))
        return Clusters(empty, session.createDataFrame([], "cluster int, centroid array<long>, cluster_inertia long, inertia long"))
    centroids, fixed = first[:clusters], chosen_pivots(first, pivots)
    points = stored(whole.mapInArrow(_with_pivot_distances(fixed), f"id {kind}, values array<int>, to_pivots array<double>"), "pivot-distances")
    for _ in range(rounds):
        parts = points.mapInArrow(_sums(centroids, fixed), "cluster int, n long, sums array<long>")
        each = parts.select("cluster", "n", F.posexplode("sums").alias("component", "part"))
        totals = each.groupBy("cluster", "component").agg(F.sum("n").alias("n"), F.sum(F.col("part").cast("decimal(38,0)")).alias("total"))
        centroids = centroids.copy()
        for row in totals.collect():
            centroids[row.cluster, row.component] = int(row.total) // row.n
    assigned = stored(points.mapInArrow(_assigned(centroids, fixed), f"id {kind}, cluster int, distance long"), "clusters")
    inertia = {r.cluster: int(r.total) for r in assigned.groupBy("cluster").agg(F.sum(F.col("distance").cast("decimal(38,0)")).alias("total")).collect()}
    rows = [(i, c, inertia.get(i, 0), sum(inertia.values())) for i, c in enumerate(centroids.tolist())]
    table = session.createDataFrame(rows, "cluster int, centroid array<long>, cluster_inertia long, inertia long")
    return Clusters(assigned.withColumnRenamed("id", id_column), table)
