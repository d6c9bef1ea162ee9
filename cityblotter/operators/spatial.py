"""Map cells and spatial clusters of coordinate text.

Grid cells are computed from the decimal text itself, so ``floor(x * 100)`` is
exact for any number of fraction digits.  Clustering runs Lloyd's k-means as
distributed aggregates over the distinct points (weighted by how many rows
share each point); only the k centres travel to the driver between rounds.
"""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.storagelevel import StorageLevel

from cityblotter.functions.rules import decimal_abs_at_most
from cityblotter.session import ensure_checkpoint_dir
from cityblotter.functions.text import col_of


def decimal_in_range(c: str | Column, limit: int) -> Column:
    """Decimal text (sign, digits, optional fraction) with ``-limit <= x <= limit``."""
    return decimal_abs_at_most(col_of(c), limit)


def floor_scaled(c: str | Column, digits: int = 2) -> Column:
    """``floor(x * 10**digits)`` of a decimal text, computed on its digits.

    Only meaningful for text that passed :func:`decimal_in_range`.
    """
    c = col_of(c)
    negative = F.substring(c, 1, 1) == F.lit("-")
    body = F.regexp_replace(c, r"^[+-]", "")
    integer = F.split(body, r"\.").getItem(0).try_cast("bigint")
    fraction = F.coalesce(F.get(F.split(body, r"\."), 1), F.lit(""))
    head = F.rpad(fraction, digits, "0").substr(1, digits).try_cast("bigint")
    rest_nonzero = fraction.rlike(rf"^[0-9]{{{digits}}}[0-9]*[1-9]")
    magnitude = integer * (10 ** digits) + head
    return F.when(negative, -magnitude - F.when(rest_nonzero, 1).otherwise(0)).otherwise(magnitude)


def weighted_points(df: DataFrame, x: str, y: str) -> DataFrame:
    """Distinct ``(x, y)`` points with ``w``, the number of rows at each."""
    return df.groupBy(F.col(x).alias("x"), F.col(y).alias("y")).agg(F.count(F.lit(1)).alias("w"))


def _assign(points: DataFrame, centres: list[tuple[float, float]]) -> DataFrame:
    """Nearest centre (first on ties) and the squared distance to it."""
    dists = [
        (F.col("x") - F.lit(cx)) * (F.col("x") - F.lit(cx)) + (F.col("y") - F.lit(cy)) * (F.col("y") - F.lit(cy))
        for cx, cy in centres
    ]
    nearest = F.least(*dists) if len(dists) > 1 else dists[0]
    return points.withColumn("d2", nearest).withColumn(
        "cluster", (F.array_position(F.array(*dists), F.col("d2")) - 1).cast("int")
    )


def _means(assigned: DataFrame) -> dict[int, tuple[float, float, int]]:
    rows = assigned.groupBy("cluster").agg(
        (F.sum(F.col("w") * F.col("x")) / F.sum("w")).alias("cx"),
        (F.sum(F.col("w") * F.col("y")) / F.sum("w")).alias("cy"),
        F.sum("w").alias("n"),
    ).collect()
    return {r["cluster"]: (r["cx"], r["cy"], r["n"]) for r in rows}


def kmeans_fixed_point(
    df: DataFrame, x: str, y: str, k: int, seed: int = 7, tol: float = 1e-9
) -> DataFrame:
    """Cluster ``(x, y)`` rows into ``min(k, distinct points)`` groups.

    Spark ML's k-means (k-means|| seeding, then Lloyd iterations until no
    centre moves) runs on the weighted distinct points.  Lloyd rounds written
    as DataFrame aggregates then confirm the fixed point, re-seeding any
    emptied cluster at the point farthest from its centre, so every point sits
    with a nearest centre and every centre is the mean of its points.  The rounds
    end when no centre moves by more than ``tol``, which lies above the noise of
    distributed sums.  Returns
    ``(cluster, center_x, center_y, n)`` with ``n`` counting rows.
    """
    # The distinct points are checkpointed to the shared checkpoint folder, so
    # the rounds never recompute them from the export, and kept in memory for
    # speed; a lost executor's blocks are re-read from the checkpoint.
    ensure_checkpoint_dir(df.sparkSession)
    staged = weighted_points(df, x, y).persist(StorageLevel.MEMORY_AND_DISK)
    # Writing a checkpoint recomputes its input unless cached, so the points are
    # cached first; the checkpointed copy is then cached for the rounds.
    points = staged.checkpoint(eager=True).persist(StorageLevel.MEMORY_AND_DISK)
    staged.unpersist()
    try:
        n_points = points.count()
        k = min(k, n_points)
        spark = df.sparkSession
        schema = f"cluster int, center_{x} double, center_{y} double, n bigint"
        if k == 0:
            return spark.createDataFrame([], schema)
        vec = VectorAssembler(inputCols=["x", "y"], outputCol="features").transform(points)
        model = KMeans(k=k, seed=seed, weightCol="w", maxIter=100, tol=0.0).fit(vec)
        centres = [(float(c[0]), float(c[1])) for c in model.clusterCenters()]
        while len(centres) < k:
            centres.append(centres[-1])
        means: dict[int, tuple[float, float, int]] = {}
        while True:
            assigned = _assign(points, centres)
            means = _means(assigned)
            missing = [i for i in range(k) if i not in means]
            if missing:
                far = assigned.orderBy(F.desc("d2"), "x", "y").limit(len(missing)).collect()
                for i, row in zip(missing, far):
                    centres[i] = (row["x"], row["y"])
                continue
            moved = max(abs(means[i][0] - centres[i][0]) + abs(means[i][1] - centres[i][1]) for i in range(k))
            centres = [(means[i][0], means[i][1]) for i in range(k)]
            if moved <= tol:
                break
        final = _means(_assign(points, centres))
        order = sorted(final, key=lambda i: (final[i][0], final[i][1]))
        rows = [(j, final[i][0], final[i][1], int(final[i][2])) for j, i in enumerate(order)]
        return spark.createDataFrame(rows, schema)
    finally:
        points.unpersist()
