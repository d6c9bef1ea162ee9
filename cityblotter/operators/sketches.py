"""Bounded-memory estimates and sampling.

* distinct counts use HyperLogLog++ (``approx_count_distinct``): each task keeps
  a fixed-size register array per group and merges them after the shuffle;
* quantiles use Greenwald-Khanna summaries (``percentile_approx``), also of
  fixed size per group and mergeable;
* frequent items are found in one pass that tracks a fixed number of them
  (``approx_top_k``);
* sampling draws an independent Bernoulli trial per row inside the scan, with no
  shuffle at all.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Relative standard deviation of the distinct-count sketch; 1% keeps the
# estimate well inside a 5% error bound.
DISTINCT_RSD = 0.01
# Quantile summary accuracy: rank error at most n / accuracy.
# Keeps the error of frequent items far below 0.1% of all rows.
TRACKED_ITEMS = 10_000
QUANTILE_ACCURACY = 10000


def approx_distinct_per_group(
    df: DataFrame,
    group: Sequence[str | Column],
    value: str,
    count_name: str = "n",
    distinct_name: str = "approx_distinct",
    rsd: float = DISTINCT_RSD,
) -> DataFrame:
    """Rows per group and an estimate of the distinct ``value`` texts in it."""
    return df.groupBy(*group).agg(
        F.count(F.lit(1)).alias(count_name),
        F.approx_count_distinct(value, rsd=rsd).alias(distinct_name),
    )


def approx_quantiles_per_group(
    df: DataFrame,
    group: Sequence[str | Column],
    value: str,
    quantiles: dict[str, float],
    accuracy: int = QUANTILE_ACCURACY,
    cast: str = "int",
) -> DataFrame:
    """Rows per group and approximate quantiles; each result is a value of the group."""
    probs = list(quantiles.values())
    agg = df.groupBy(*group).agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx(value, probs, accuracy).alias("_q"),
    )
    keys = [c for c in agg.columns if c not in ("n", "_q")]
    return agg.select(
        *keys, "n", *[F.col("_q")[i].cast(cast).alias(name) for i, name in enumerate(quantiles)]
    )


def frequent_items(
    df: DataFrame, item: str, min_share: float, count_name: str = "est_n", tracked: int = TRACKED_ITEMS
) -> DataFrame:
    """Items whose row count is at least ``min_share`` of all rows.

    The total includes rows whose item is NULL; NULL itself is never listed.  One
    pass keeps at most ``tracked`` items in memory.  Counts are exact while there are
    fewer distinct items, and else off by a few rows in ``tracked`` at most.
    """
    most = int(1 / min_share) + 1
    top = F.expr(f"approx_top_k(`{item}`, {most}, {tracked})")
    found = df.agg(top.alias("_top"), F.count(F.lit(1)).alias("_total"))
    listed = found.select(F.explode("_top").alias("_top"), "_total")
    return listed.select(F.col("_top.item").alias(item), F.col("_top.count").alias(count_name), "_total").where(
        F.col(item).isNotNull() & (F.col(count_name) >= F.col("_total") * F.lit(min_share))
    ).drop("_total")


def bernoulli_sample(
    df: DataFrame,
    fraction: float,
    seed: int,
    stratum: Column | None = None,
    fractions: dict[str, float] | None = None,
) -> DataFrame:
    """Each row taken independently with its stratum's probability.

    ``fractions`` maps stratum values to probabilities; other strata use
    ``fraction``.  The draw is seeded per partition, so a fixed seed over the
    same input files gives the same sample.
    """
    p = F.lit(float(fraction))
    if stratum is not None and fractions:
        lookup = F.create_map(*[x for k, v in fractions.items() for x in (F.lit(k), F.lit(float(v)))])
        p = F.coalesce(lookup[stratum], p)
    return df.where(F.rand(seed) < p)
