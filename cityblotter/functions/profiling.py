"""Type tags: a base type and a semantic type per cell.

Tags describe a cell and never change it.  A blank cell has length 0 and is
tagged like any other text that fails a shape.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from cityblotter.functions.calendar import DATE_SHAPE
from cityblotter.functions.text import col_of

# Base and semantic type labels.
STRING = "STRING"
INT = "INT"
DATE = "Date"
OTHER = "Other"
COMPLAINT_DATE = "Complaint Date"
BOROUGH_NAME = "Borough name"
CRIME_STATUS = "Crime Status"
CRIME_TYPE = "Crime Type"
OFFENSE_KEY_CODE = "Offense Key Code"

INTEGER_TEXT = r"^\s*[+-]?[0-9]+\s*\z"
# Date shape whose month and day are not the single character 0.
COMPLAINT_DATE_SHAPE = r"^(?!0/)[0-9]{1,2}/(?!0/)[0-9]{1,2}/[0-9]{4}\z"


def _tag(test: Column, label: str, fallback: str) -> Column:
    """``label`` where the test is true, ``fallback`` where it is false or NULL."""
    return F.when(test, F.lit(label)).otherwise(F.lit(fallback))


def _length_between(c: Column, low: int, high: int) -> Column:
    return F.length(c).between(low, high)


def base_string(c: str | Column) -> Column:
    return F.lit(STRING)


def base_int(c: str | Column) -> Column:
    return _tag(col_of(c).rlike(INTEGER_TEXT), INT, STRING)


def base_date(c: str | Column) -> Column:
    return _tag(col_of(c).rlike(DATE_SHAPE), DATE, STRING)


def semantic_date(c: str | Column) -> Column:
    return _tag(col_of(c).rlike(COMPLAINT_DATE_SHAPE), COMPLAINT_DATE, OTHER)


def semantic_borough(c: str | Column) -> Column:
    return _tag(_length_between(col_of(c), 5, 13), BOROUGH_NAME, OTHER)


def semantic_status(c: str | Column) -> Column:
    return _tag(_length_between(col_of(c), 1, 9), CRIME_STATUS, OTHER)


def semantic_crime_type(c: str | Column) -> Column:
    return _tag(_length_between(col_of(c), 6, 11), CRIME_TYPE, OTHER)


def semantic_code(c: str | Column) -> Column:
    return _tag(col_of(c).rlike(r"^[0-9]{3}\z"), OFFENSE_KEY_CODE, OTHER)


TagFn = Callable[[str | Column], Column]
