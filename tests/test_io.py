"""Sources and sinks: text survives a round trip, header lines go, nothing else does."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from cityblotter.plans.exports import load_named_incident_csv
from cityblotter.schemas import INCIDENT_COLUMNS
from cityblotter.sources.headers import drop_header_copies
from cityblotter.sources.sinks import write_csv, write_json_lines, write_text_column
from tests.conftest import as_multiset

COLS = ("a", "b", "c")


def write_file(path, text):
    with open(path, "w", encoding="utf-8") as fh:
        fh.write(text)


def test_header_copies_are_compared_with_names(spark):
    df = spark.createDataFrame(
        [("A", "B"), ("A", "B"), ("x", "y"), ("A", None), ("a", "b")], "a string, b string"
    )
    assert as_multiset(drop_header_copies(df).collect()) == as_multiset(
        [("x", "y"), ("A", None), ("a", "b")]
    )


def test_text_and_json_sinks(spark, tmp_path):
    df = spark.createDataFrame([("BRONX", 1), ("BRONX", 2), (None, 3)], "boro string, n long")
    text_out = str(tmp_path / "text")
    write_text_column(df, "boro", text_out)
    assert sorted(r.value for r in spark.read.text(text_out).collect()) == ["", "BRONX", "BRONX"]
    json_out = str(tmp_path / "json")
    write_json_lines(df, json_out)
    back = spark.read.schema("boro string, n long").json(json_out)
    assert as_multiset(back.collect()) == as_multiset(df.collect())
    assert any(name.startswith("part-") for name in os.listdir(json_out))


def test_writers_never_trim(spark, tmp_path):
    df = spark.createDataFrame([("  x  ",)], "v string")
    out = str(tmp_path / "trim")
    write_csv(df, out)
    assert spark.read.options(ignoreLeadingWhiteSpace="false", ignoreTrailingWhiteSpace="false").csv(
        out
    ).select(F.col("_c0")).first()[0] == "  x  "


def test_named_incident_export_keeps_line_breaks(spark, tmp_path):
    # Made-up incidents with every kind of line break, in a field and at its end.
    given = [("1", "a\nb", "x\n"), ("2", "c\r\nd", 'said "no",\r'), ("3", None, "plain")]
    write_csv(spark.createDataFrame(given, "ID string, Block string, LocationDescription string"), str(tmp_path / "out"), header=True)
    back = load_named_incident_csv(spark, f"file://{tmp_path}/out")
    assert back.columns == list(INCIDENT_COLUMNS)
    assert sorted((r.id, r.block, r.locationdescription) for r in back.collect()) == given
    assert {r.casenumber for r in back.collect()} == {None}
