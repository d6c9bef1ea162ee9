"""Validity rules as data.

A :class:`Rule` holds a test on non-blank text, the label a blank cell gets, and
whether a blank cell passes the gate.  Every rule yields two expressions:

* ``label(c)``  - ``'NULL'`` (or the rule's blank label) for a blank cell, else
  ``'VALID'`` or ``'INVALID'``;
* ``passes(c)`` - the gate used by the cleaners; never NULL.

Cleaners are ordered mappings from column name to rule.  Nothing is trimmed:
domain tests compare upper-cased text, so ``'Queens'`` passes and ``' BRONX'``
does not.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from cityblotter.functions.calendar import CLOCK_24H, date_in_years
from cityblotter.functions.text import (
    col_of,
    digit_code_in_range,
    is_blank,
    matches,
    upper_is_one_of,
    whole_number_below,
)

VALID = "VALID"
INVALID = "INVALID"
NULL_LABEL = "NULL"

# Accepted domains, compared with the upper-cased cell text.
BOROUGHS = ("BRONX", "BROOKLYN", "MANHATTAN", "QUEENS", "STATEN ISLAND")
COMPLAINT_STATUSES = ("ATTEMPTED", "COMPLETED")
LAW_CATEGORIES = ("FELONY", "MISDEMEANOR", "VIOLATION")
OCCURRENCE_POSITIONS = ("INSIDE", "OUTSIDE", "FRONT OF", "REAR OF", "OPPOSITE OF")
AGENCIES = (
    "NYPD", "HPD", "DOT", "DCA", "DOHMH", "DEP", "DPR", "DSNY", "DOB", "DHS",
    "DOITT", "CHALL", "TLC", "HRA",
)

# Numeric bounds of the identifier and code rules, and the accepted report years.
COMPLAINT_NUMBER_RANGE = (100000001, 999999998)
CORE_KEY_CODE_RANGE = (101, 899)
FULL_OFFENSE_CODE_RANGE = (101, 998)
REPORT_YEARS = (2006, 2015)

# Labels given to blank cells that are allowed to stay blank.
END_DATE_BLANK_LABEL = "not defined"
PARK_BLANK_LABEL = "Not a park"
HOUSING_BLANK_LABEL = "Not a hadevelopt"

LATITUDE_LIMIT = 90
LONGITUDE_LIMIT = 180


@dataclass(frozen=True)
class Rule:
    """A validity rule for one text column.

    ``test`` is false for the empty text and may be NULL for NULL.
    """

    test: Callable[[Column], Column]
    blank_label: str = NULL_LABEL
    accepts_blank: bool = False

    def label(self, c: str | Column) -> Column:
        c = col_of(c)
        return F.when(self.test(c), F.lit(VALID)).when(c != "", F.lit(INVALID)).otherwise(F.lit(self.blank_label))

    def gate(self, c: str | Column) -> Column:
        """True where the cell passes, false or NULL where it does not: what a filter needs."""
        c = col_of(c)
        return is_blank(c) | self.test(c) if self.accepts_blank else self.test(c)

    def passes(self, c: str | Column) -> Column:
        """Whether the cell passes; never NULL."""
        return F.coalesce(self.gate(c), F.lit(False))

    def with_blank(self, label: str, accepts: bool) -> Rule:
        return Rule(self.test, label, accepts)


# ----------------------------------------------------------------- rule kinds

def presence() -> Rule:
    """Any non-blank text is valid."""
    return Rule(lambda c: c != "")


def domain(values: tuple[str, ...]) -> Rule:
    """Upper-cased text is one of ``values``."""
    return Rule(lambda c: upper_is_one_of(c, values))


def digit_code(n_digits: int, low: int, high: int) -> Rule:
    """Exactly ``n_digits`` ASCII digits with value in ``low..high``."""
    return Rule(lambda c: digit_code_in_range(c, n_digits, low, high))


def date_between(first_year: int, last_year: int) -> Rule:
    """A real calendar date written ``MM/DD/YYYY``, zero-padded, in the year range."""
    return Rule(lambda c: date_in_years(c, first_year, last_year))


def coordinate_lenient(limit: int) -> Rule:
    """Rejects only an all-digit value below ``limit``; any other text passes.

    This is the historical coordinate check, kept so that cleaned tables stay
    comparable with earlier runs.  ``coordinate_strict`` is the real range test.
    """
    return Rule(lambda c: c.rlike(rf"(?s)^(?!{whole_number_below(limit)}\z)."))


DECIMAL_TEXT = r"^[+-]?[0-9]+(\.[0-9]+)?\z"


def decimal_integer_part(c: Column) -> Column:
    """Integer digits of a decimal text with sign and leading zeros removed."""
    return F.regexp_extract(c, r"^[+-]?0*([0-9]*)", 1)


def decimal_abs_below(c: Column, limit: int) -> Column:
    """Decimal text (sign, digits, optional fraction) with ``|x| < limit``, exactly; NULL for NULL.

    ``|x| < limit`` holds exactly when the integer part is below ``limit``, so the
    test reads digits and never rounds through a floating-point value.
    """
    return c.rlike(rf"^[+-]?{whole_number_below(limit)}(\.[0-9]+)?\z")


def decimal_abs_at_most(c: Column, limit: int) -> Column:
    """Decimal text with ``|x| <= limit``, exactly."""
    frac_zero = ~c.rlike(r"\.[0-9]*[1-9]")
    ip = decimal_integer_part(c)
    width = len(str(limit))
    ip_value = F.coalesce(F.nullif(ip, F.lit("")).try_cast("int"), F.lit(0))
    return (
        matches(c, DECIMAL_TEXT)
        & (F.length(ip) <= width)
        & ((ip_value < limit) | ((ip_value == limit) & frac_zero))
    )


def coordinate_strict(limit: int) -> Rule:
    """A decimal number strictly between ``-limit`` and ``limit``."""
    return Rule(lambda c: decimal_abs_below(c, limit))


def clock_time_strict() -> Rule:
    """Exactly ``HH:MM:SS`` with hour 00..23 and minute, second 00..59."""
    return Rule(lambda c: c.rlike(CLOCK_24H))


# --------------------------------------------------------------- rule sets

def complaint_number_rule(blank_label: str = NULL_LABEL) -> Rule:
    low, high = COMPLAINT_NUMBER_RANGE
    return digit_code(9, low, high).with_blank(blank_label, False)


def report_date_rule() -> Rule:
    return date_between(*REPORT_YEARS)


def core_rules() -> dict[str, Rule]:
    """Gates of the eight-column core complaint cleaner."""
    return {
        # A blank complaint number is labelled INVALID by the core cleaner.
        "cmplnt_num": complaint_number_rule(INVALID),
        "cmplnt_fr_dt": report_date_rule(),
        "cmplnt_fr_tm": presence(),
        "rpt_dt": report_date_rule(),
        "ky_cd": digit_code(3, *CORE_KEY_CODE_RANGE),
        "crm_atpt_cptd_cd": domain(COMPLAINT_STATUSES),
        "law_cat_cd": domain(LAW_CATEGORIES),
        "boro_nm": domain(BOROUGHS),
    }


def full_rules(strict: bool = False) -> dict[str, Rule]:
    """The 16 gates of the full complaint cleaner.

    With ``strict=True`` clock times must be real ``HH:MM:SS`` readings and
    coordinates must be decimal numbers strictly inside +-90 and +-180.
    """
    time_rule = clock_time_strict() if strict else presence()
    lat_rule = coordinate_strict(LATITUDE_LIMIT) if strict else coordinate_lenient(LATITUDE_LIMIT)
    lon_rule = coordinate_strict(LONGITUDE_LIMIT) if strict else coordinate_lenient(LONGITUDE_LIMIT)
    code = digit_code(3, *FULL_OFFENSE_CODE_RANGE)
    return {
        "cmplnt_num": complaint_number_rule(NULL_LABEL),
        "cmplnt_fr_dt": report_date_rule(),
        "cmplnt_fr_tm": time_rule,
        "cmplnt_to_dt": report_date_rule().with_blank(END_DATE_BLANK_LABEL, True),
        "cmplnt_to_tm": time_rule,
        "rpt_dt": report_date_rule(),
        "ky_cd": code,
        "pd_cd": code,
        "crm_atpt_cptd_cd": domain(COMPLAINT_STATUSES),
        "law_cat_cd": domain(LAW_CATEGORIES),
        "boro_nm": domain(BOROUGHS),
        "loc_of_occur": domain(OCCURRENCE_POSITIONS),
        "x_coord": presence(),
        "y_coord": presence(),
        "latitude": lat_rule,
        "longitude": lon_rule,
    }


def park_rule() -> Rule:
    """Any park name; blank is labelled 'Not a park' and accepted."""
    return presence().with_blank(PARK_BLANK_LABEL, True)


def housing_rule() -> Rule:
    """Any housing development; blank is labelled 'Not a hadevelopt' and accepted."""
    return presence().with_blank(HOUSING_BLANK_LABEL, True)


def service_request_rules() -> dict[str, Rule]:
    """Gates of the service request cleaner."""
    return {
        "agency": domain(AGENCIES),
        "location_type": presence(),
        "borough": domain(BOROUGHS),
    }


def gates(rules: dict[str, Rule]) -> Column:
    """AND of every gate; false or NULL where one fails, which a filter drops alike."""
    return reduce(Column.__and__, (rule.gate(name) for name, rule in rules.items()))


def all_pass(rules: dict[str, Rule]) -> Column:
    """Whether every gate passes; never NULL."""
    return F.coalesce(gates(rules), F.lit(False))
