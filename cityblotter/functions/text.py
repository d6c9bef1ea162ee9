"""Blank tests and exact text patterns.

A cell is *blank* when it is SQL NULL or the empty string; CSV readers produce
the first, other exports the second, and the rules treat both alike.  Patterns
end in ``\\z`` because Java's ``$`` also matches before a final line break.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_blank(c: str | Column) -> Column:
    """True for NULL or ''; never NULL itself."""
    c = col_of(c)
    return c.isNull() | (c == F.lit(""))


def blank_to_null(c: str | Column) -> Column:
    """The text with '' turned into NULL, so blank values form one group."""
    return F.nullif(col_of(c), F.lit(""))


def matches(c: str | Column, pattern: str) -> Column:
    """Regex test that is False (not NULL) for NULL input."""
    return F.coalesce(col_of(c).rlike(pattern), F.lit(False))


def digits_pattern(n: int) -> str:
    """Exactly ``n`` ASCII digits and nothing else."""
    return rf"^[0-9]{{{n}}}\z"


def digit_code_in_range(c: str | Column, n_digits: int, low: int, high: int) -> Column:
    """Exactly ``n_digits`` ASCII digits whose value lies in ``low..high``; NULL for NULL.

    Numbers of equal length are ordered like their text.
    """
    c = col_of(c)
    return c.rlike(digits_pattern(n_digits)) & c.between(f"{low:0{n_digits}d}", f"{high:0{n_digits}d}")


def whole_number_below(limit: int) -> str:
    """Pattern of ASCII digits, leading zeros allowed, whose value is below ``limit`` (10 or more)."""
    text = str(limit)
    shorter = [f"[0-9]{{1,{len(text) - 1}}}"]
    smaller = [
        f"{text[:i]}[{int(i == 0)}-{int(d) - 1}][0-9]{{{len(text) - i - 1}}}"
        for i, d in enumerate(text) if int(d) > int(i == 0)
    ]
    return f"0*(?:{'|'.join(shorter + smaller)})"


def upper_in(c: str | Column, values: tuple[str, ...] | list[str]) -> Column:
    """Upper-cased text is one of ``values``; nothing is trimmed.  False for NULL."""
    return F.coalesce(upper_is_one_of(c, values), F.lit(False))


def upper_is_one_of(c: str | Column, values: tuple[str, ...] | list[str]) -> Column:
    """Like :func:`upper_in`, but NULL for NULL."""
    return F.upper(col_of(c)).isin(list(values))
