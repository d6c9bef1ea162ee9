"""Row counts by key, orderings and top-k.

Counts are ``groupBy(...).agg(count)``: a partial hash aggregate in every scan
task, then a shuffle of at most one row per key per task.  A hot key (one
offence code holding a large share of rows) is therefore absorbed map-side and
never lands whole in one reducer.  Sorting and ranking happen after counting,
on the small aggregated result.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def count_by(df: DataFrame, *keys: str | Column, name: str = "n") -> DataFrame:
    """One row per distinct key tuple (NULL a value of its own) with its row count."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))


def count_by_excluding(
    df: DataFrame, keys: Sequence[str], excluded: Column, name: str = "n", extra: Sequence[Column] = ()
) -> DataFrame:
    """``count_by`` over the rows that do not match ``excluded``, computed as
    the counts of all rows minus the counts of the excluded rows.

    Used when deciding ``excluded`` needs many columns but the excluded rows
    are rare and findable by pushed-down equality filters (header copies): the
    main count reads only the key columns, the excluded rows are found with
    Parquet statistics skipping most of the file, and the two small aggregates
    are joined NULL-safely on the keys.  Keys left with no rows are dropped.
    ``extra`` aggregates are computed over all rows and kept as they are, so
    they must be ones the excluded rows cannot change.
    """
    total = df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name), *extra).alias("t")
    removed = count_by(df.where(excluded), *keys, name="_removed").alias("r")
    cond = None
    for k in keys:
        c = F.col(f"t.{k}").eqNullSafe(F.col(f"r.{k}"))
        cond = c if cond is None else cond & c
    joined = total.join(removed, on=cond, how="left")
    remaining = (F.col(f"t.{name}") - F.coalesce(F.col("r._removed"), F.lit(0))).alias(name)
    extras = [F.col(f"t.{c}") for c in total.columns if c not in (*keys, name)]
    return joined.select(*[F.col(f"t.{k}").alias(k) for k in keys], remaining, *extras).where(F.col(name) > 0)


def order_by_keys(df: DataFrame, *keys: str) -> DataFrame:
    """Ascending by the keys, NULLs first; text sorts as text."""
    return df.orderBy(*[F.col(k).asc_nulls_first() for k in keys])


def order_by_count(df: DataFrame, *keys: str, count_col: str = "n") -> DataFrame:
    """Ascending by count (rarest first); keys break ties so output is stable."""
    return df.orderBy(F.col(count_col).asc(), *[F.col(k).asc_nulls_first() for k in keys])


def top_k(df: DataFrame, k: int, order: Sequence[Column], rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows by ``order`` with their 1-based rank.

    ``orderBy().limit()`` plans as a per-task top-k followed by a merge of at
    most ``k`` rows per task, so no task sorts the whole input.
    """
    head = df.orderBy(*order).limit(k)
    return head.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)).cast("int"))


def top_k_per_group(
    df: DataFrame,
    group: Sequence[str],
    order: Sequence[Column],
    k: int,
    rank_col: str = "rank",
) -> DataFrame:
    """The first ``k`` rows of each group by ``order``, ranked 1..k.

    A ``row_number() <= k`` filter lets Spark plan a partial group limit before
    the shuffle, so each task sends at most ``k`` rows per group.
    """
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w).cast("int")).where(F.col(rank_col) <= k)


def share(numerator: Column, denominator: Column) -> Column:
    """``numerator / denominator`` as double; NULL when the denominator is 0 or NULL."""
    return F.try_divide(numerator.cast("double"), denominator.cast("double"))
