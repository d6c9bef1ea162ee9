"""Location classes from free location-type text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from cityblotter.functions.text import col_of

# Keyword groups, tested in this order on the upper-cased text; the first
# group with a keyword contained in the text gives the class.
LOCATION_CLASS_KEYWORDS: tuple[tuple[str, tuple[str, ...]], ...] = (
    ("RESIDENTIAL", ("RESIDENTIAL BUILDING", "HOUSE")),
    ("COMMERCIAL", ("COMMERCIAL", "RESTAURANTS", "STORE", "DELI", "BAR")),
    ("OUTDOORS/ROADSIDE", ("STREET", "SIDEWALK", "CURB")),
)
OTHER_CLASS = "OTHER"


def location_class(c: str | Column) -> Column:
    """Class of a location text; blank and unmatched text are ``OTHER``."""
    text = F.upper(F.coalesce(col_of(c), F.lit("")))
    expr = None
    for label, words in LOCATION_CLASS_KEYWORDS:
        hit = None
        for w in words:
            t = text.contains(w)
            hit = t if hit is None else (hit | t)
        expr = F.when(hit, F.lit(label)) if expr is None else expr.when(hit, F.lit(label))
    return expr.otherwise(F.lit(OTHER_CLASS))


LOCATION_CLASS_SQL_TEMPLATE = """CASE
  WHEN contains(upper(coalesce({c}, '')), 'RESIDENTIAL BUILDING') OR contains(upper(coalesce({c}, '')), 'HOUSE')
    THEN 'RESIDENTIAL'
  WHEN contains(upper(coalesce({c}, '')), 'COMMERCIAL') OR contains(upper(coalesce({c}, '')), 'RESTAURANTS')
    OR contains(upper(coalesce({c}, '')), 'STORE') OR contains(upper(coalesce({c}, '')), 'DELI')
    OR contains(upper(coalesce({c}, '')), 'BAR') THEN 'COMMERCIAL'
  WHEN contains(upper(coalesce({c}, '')), 'STREET') OR contains(upper(coalesce({c}, '')), 'SIDEWALK')
    OR contains(upper(coalesce({c}, '')), 'CURB') THEN 'OUTDOORS/ROADSIDE'
  ELSE 'OTHER' END"""
