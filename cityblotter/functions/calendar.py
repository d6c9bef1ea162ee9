"""Calendar and clock parsing of text cells.

Dates in the exports are ``MM/DD/YYYY`` text and times are ``hh:mm:ss`` text,
sometimes with an ``AM``/``PM`` suffix.  Nothing here depends on the session
time zone: dates become ``DateType`` and clock readings become seconds counted
on a zone-free local calendar, so differences never shift across daylight
saving changes.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from cityblotter.functions.text import col_of, matches

# Real calendar dates written MM/DD/YYYY: every month's days, then 29 February of leap years.
_REAL_DATE = (
    r"(?!.{6}0000)(?:"
    r"(?:(?:0[13578]|1[02])/(?:0[1-9]|[12][0-9]|3[01])|(?:0[469]|11)/(?:0[1-9]|[12][0-9]|30)|02/(?:0[1-9]|1[0-9]|2[0-8]))/[0-9]{4}"
    r"|02/29/(?:[0-9]{2}(?:0[48]|[2468][048]|[13579][26])|(?:[02468][048]|[13579][26])00)"
    r")\z"
)
DATE_SHAPE = r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}\z"
CLOCK_24H = r"^([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]\z"
CLOCK_12H_STAMP = r"^[0-9]{2}/[0-9]{2}/[0-9]{4} (0[1-9]|1[0-2]):[0-5][0-9]:[0-5][0-9] (AM|PM)\z"


def _padded_parts(c: Column) -> tuple[Column, Column, Column]:
    """Year, month and day integers of text already shaped ``MM/DD/YYYY``."""
    return (
        F.substring(c, 7, 4).try_cast("int"),
        F.substring(c, 1, 2).try_cast("int"),
        F.substring(c, 4, 2).try_cast("int"),
    )


def is_padded_date(c: str | Column) -> Column:
    """Text is a real calendar date written exactly ``MM/DD/YYYY``; never NULL.

    One pattern checks it all, which keeps the generated code short and needs no
    date parser.
    """
    return matches(c, "^" + _REAL_DATE)


def padded_date(c: str | Column) -> Column:
    """A real calendar date written exactly ``MM/DD/YYYY``; NULL otherwise."""
    c = col_of(c)
    year, month, day = _padded_parts(c)
    return F.when(c.rlike("^" + _REAL_DATE), F.make_date(year, month, day))


def date_in_years(c: str | Column, first_year: int, last_year: int) -> Column:
    """Padded real date whose year lies in ``first_year..last_year``; NULL for NULL."""
    years = "|".join(f"{year:04d}" for year in range(first_year, last_year + 1))
    return col_of(c).rlike(rf"^(?=.{{6}}(?:{years})\z){_REAL_DATE}")


def day_token(c: str | Column) -> Column:
    """Text between the first and second '/', padding kept; NULL if absent."""
    return F.get(F.split(col_of(c), "/"), 1)


def month_token(c: str | Column) -> Column:
    """Text before the first '/', padding kept."""
    return F.get(F.split(col_of(c), "/"), 0)


def weekday_of(date: Column) -> Column:
    """Day of week with Monday 0 through Sunday 6."""
    return F.weekday(date)


def month_start(date: Column) -> Column:
    """First day of the date's calendar month."""
    return F.trunc(date, "month")


def clock_24h_hour(c: str | Column) -> Column:
    """Hour of an exact ``HH:MM:SS`` 24-hour reading, else NULL."""
    c = col_of(c)
    return F.when(matches(c, CLOCK_24H), F.substring(c, 1, 2).try_cast("int"))


def stamp_12h_date(c: str | Column) -> Column:
    """Date part of ``MM/DD/YYYY hh:mm:ss AM``; NULL unless the whole stamp is valid."""
    c = col_of(c)
    return F.when(matches(c, CLOCK_12H_STAMP), padded_date(F.substring(c, 1, 10)))


def _clock_12h_hour(c: Column) -> Column:
    """Hour 0..23 read from positions 12-13 and the AM/PM marker, unchecked."""
    hh = F.substring(c, 12, 2).try_cast("int")
    pm = F.substring(c, 21, 2) == F.lit("PM")
    return (hh % 12) + F.when(pm, 12).otherwise(0)


def stamp_12h_hour(c: str | Column) -> Column:
    """Hour 0..23 of a valid ``MM/DD/YYYY hh:mm:ss AM`` stamp, else NULL."""
    c = col_of(c)
    return F.when(stamp_12h_date(c).isNotNull(), _clock_12h_hour(c))


def local_time(seconds: Column) -> Column:
    """Seconds since 1970-01-01 00:00 on a zone-free calendar as a local time stamp."""
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz") + F.make_dt_interval(secs=seconds)


def stamp_12h_seconds(c: str | Column) -> Column:
    """Seconds since 1970-01-01 00:00 on a zone-free calendar, for a valid
    ``MM/DD/YYYY hh:mm:ss AM`` stamp; NULL otherwise.

    The date part decides validity: for an invalid stamp it is NULL and so is
    the sum, so the clock fields are read without a second check.
    """
    c = col_of(c)
    day = stamp_12h_date(c)
    minute = F.substring(c, 15, 2).try_cast("bigint")
    second = F.substring(c, 18, 2).try_cast("bigint")
    return (
        F.unix_date(day).cast("bigint") * 86400
        + _clock_12h_hour(c).cast("bigint") * 3600
        + minute * 60
        + second
    )
