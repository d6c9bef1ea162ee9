"""Exact copies and re-exported keys.

Copies are collapsed with a partial aggregate over every column, so a row repeated
millions of times costs one shuffled row per task.  Versions per key are counted on
a digest of each row, so free text never crosses a shuffle.  A hot key is
pre-aggregated map-side instead of being gathered whole in one task.  NULL equals
NULL throughout, as in SQL grouping, and differs from an empty text.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def collapse_copies(df: DataFrame, columns: Sequence[str] | None = None, name: str = "copies") -> DataFrame:
    """One row per distinct row of ``columns`` with how many rows equal it."""
    cols = list(columns) if columns is not None else df.columns
    return df.groupBy(*cols).agg(F.count(F.lit(1)).alias(name))


def repeated_keys(df: DataFrame, key: str, min_rows: int = 2, skip_blank: bool = False) -> DataFrame:
    """Keys on at least ``min_rows`` rows: ``rows`` and distinct ``versions``.

    ``versions`` counts distinct rows over all columns, so 1 means every row is
    an exact copy.  A NULL key is never reported; with ``skip_blank=True`` rows
    whose key is '' are left out too, otherwise '' is a key like any other.
    """
    keep = F.col(key).isNotNull()
    if skip_blank:
        keep = keep & (F.col(key) != F.lit(""))
    # JSON leaves NULL fields out and keeps empty ones, so the two stay apart.
    digest = F.unhex(F.sha2(F.to_json(F.struct(*df.columns)), 256))
    distinct_rows = collapse_copies(df.where(keep).select(key, digest.alias("digest")))
    return (
        distinct_rows.groupBy(key)
        .agg(F.sum("copies").cast("bigint").alias("rows"), F.count(F.lit(1)).alias("versions"))
        .where(F.col("rows") >= min_rows)
    )
