"""Header copies inside an export.

Exports concatenated from several files repeat their header line.  A header
copy is a row in which every column holds that column's own name in upper
case.  Rows are compared with those names, never with the first row read, so a
data row is never lost because it happens to come first.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def is_header_copy(columns: Sequence[str], names: Sequence[str] | None = None) -> Column:
    """True when every column equals its header text; never NULL."""
    names = list(names) if names is not None else [c.upper() for c in columns]
    cond = F.lit(True)
    for c, name in zip(columns, names):
        cond = cond & F.col(c).eqNullSafe(F.lit(name))
    return cond


def drop_header_copies(
    df: DataFrame, names: Sequence[str] | None = None, columns: Sequence[str] | None = None
) -> DataFrame:
    """Every row except header copies; repeats of data rows are kept.

    ``columns`` limits the comparison to some columns (all by default).  That is
    exact only when any row matching the header on those columns is rejected
    later anyway, as validity gates reject a header's complaint number; it lets
    the scan skip the other columns when the query does not need them.
    """
    cols = list(columns) if columns is not None else df.columns
    return df.where(~is_header_copy(cols, names))
