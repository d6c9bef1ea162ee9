"""Stored tables are read by position: names do not matter, short tables pad
with NULL text columns and extra columns are ignored."""

from __future__ import annotations

from cityblotter.schemas import COMPLAINT_COLUMNS, INCIDENT_COLUMNS
from cityblotter.sources.tables import by_position, read_complaints, read_incidents
from tests.conftest import data_dir


def test_by_position_renames_pads_and_trims(spark):
    short = spark.createDataFrame([("1", "2")], "x string, y string")
    out = by_position(short, ("a", "b", "c"))
    assert out.columns == ["a", "b", "c"]
    assert out.first() == ("1", "2", None)
    wide = spark.createDataFrame([("1", "2", "3", "4")], "p string, q string, r string, s string")
    assert by_position(wide, ("a", "b")).first() == ("1", "2")
    numbers = spark.createDataFrame([(7,)], "n long")
    assert by_position(numbers, ("a",)).dtypes == [("a", "string")]


def test_stored_tables_have_their_layouts(spark):
    complaints = read_complaints(spark, data_dir("sf0.001"))
    assert complaints.columns == list(COMPLAINT_COLUMNS)
    assert all(t == "string" for _, t in complaints.dtypes)
    incidents = read_incidents(spark, data_dir("sf0.001"))
    assert incidents.columns == list(INCIDENT_COLUMNS)
