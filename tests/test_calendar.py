"""Calendar parsing against Python's own calendar, on generated text."""

from __future__ import annotations

import datetime as dt

from hypothesis import given, settings
from hypothesis import strategies as st

from cityblotter.functions.calendar import is_padded_date, padded_date, stamp_12h_hour, stamp_12h_seconds


def python_date(text):
    if len(text) != 10 or text[2] != "/" or text[5] != "/":
        return None
    parts = (text[0:2], text[3:5], text[6:10])
    if not all(p.isascii() and p.isdigit() for p in parts):
        return None
    try:
        return dt.date(int(parts[2]), int(parts[0]), int(parts[1]))
    except ValueError:
        return None


digits = st.text(alphabet="0123456789", min_size=1, max_size=4)
shaped = st.builds(lambda m, d, y: f"{m}/{d}/{y}", digits, digits, digits)
texts = st.lists(st.one_of(shaped, st.text(max_size=12)), min_size=1, max_size=60)


@settings(max_examples=15, deadline=None)
@given(texts)
def test_padded_date_matches_python(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = df.select(is_padded_date("v").alias("ok"), padded_date("v").alias("d")).collect()
    for v, row in zip(values, got):
        want = python_date(v)
        assert row["ok"] == (want is not None), v
        assert row["d"] == want, v


def test_boundary_dates(spark):
    values = ["02/29/2012", "02/29/2011", "02/29/2000", "02/29/1900", "04/31/2010", "12/31/2015",
              "00/10/2010", "13/01/2010", "01/00/2010", "01/01/0000", "1/05/2010", "01/05/2010 "]
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = [r[0] for r in df.select(padded_date("v")).collect()]
    assert got == [python_date(v) for v in values]


def test_clock_stamps(spark):
    # Made-up stamps, including a 12 AM and a 12 PM reading and malformed ones.
    values = ["03/12/2011 08:56:24 PM", "03/12/2011 12:00:00 AM", "03/12/2011 12:30:00 PM",
              "03/12/2011 00:30:00 AM", "02/30/2011 01:00:00 AM", "3/12/2011 08:56:24 PM", None]
    df = spark.createDataFrame([(v,) for v in values], "v string")
    rows = df.select(stamp_12h_hour("v").alias("h"), stamp_12h_seconds("v").alias("s")).collect()
    assert [r["h"] for r in rows] == [20, 0, 12, None, None, None, None]
    base = (dt.date(2011, 3, 12) - dt.date(1970, 1, 1)).days * 86400
    assert rows[0]["s"] == base + 20 * 3600 + 56 * 60 + 24
    assert rows[1]["s"] == base
