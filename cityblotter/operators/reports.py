"""Report tables for the charts: lookups, ratios, full grids and feeds.

Reports are built from counts, which are small, and only then joined to
lookups.  A broadcast is requested only for a side whose size is bounded by
construction (counts over a fixed domain); lookup joins carry no hint, so the
planner broadcasts a lookup when its measured size is under the threshold and
falls back to a sort-merge join otherwise.
"""

from __future__ import annotations

import itertools
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def attach_lookup(counts: DataFrame, lookup: DataFrame, key: str) -> DataFrame:
    """``counts`` LEFT JOIN ``lookup`` on ``key``; rows without a match keep NULLs.

    No hint is given: the planner broadcasts the lookup when its measured size
    is under the broadcast threshold (lookup tables such as offence names
    and borough populations are) and uses a sort-merge join otherwise, so a
    large lookup is never pulled into memory.  The lookup holds each key at
    most once, so no row is multiplied.
    """
    return counts.join(lookup, on=key, how="left")


def rounded_ratio(numerator: Column, denominator: Column, places: int) -> Column:
    """``numerator / denominator`` rounded half up to ``places`` decimals.

    Computed in decimal arithmetic so the rounding sees the exact quotient
    (2.317 becomes 2.32); NULL when the denominator is NULL or 0.
    """
    q = F.try_divide(numerator.cast("decimal(20,0)"), denominator.cast("decimal(20,0)"))
    return F.round(q, places).cast("double")


def domain_grid(spark: SparkSession, columns: Sequence[tuple[str, Sequence[str]]]) -> DataFrame:
    """Every combination of the given fixed domains, one column per domain.

    The domains are short constant lists, so the grid is one small partition.
    """
    names = [name for name, _ in columns]
    rows = list(itertools.product(*[values for _, values in columns]))
    schema = ", ".join(f"{n} string" for n in names)
    return spark.createDataFrame(rows, schema).coalesce(1)


def weekday_name(weekday: Column) -> Column:
    """Monday..Sunday for 0..6."""
    names = F.array(*[F.lit(n) for n in WEEKDAY_NAMES])
    return F.get(names, weekday)


# Weekday labels for 0..6.
WEEKDAY_NAMES = ("Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday", "Sunday")


def unpadded(c: Column) -> Column:
    """A digit label without zero padding ('07' -> '7'); other text unchanged."""
    return F.coalesce(c.try_cast("int").cast("string"), c)
