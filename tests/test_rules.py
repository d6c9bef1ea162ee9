"""Boundary cases of the type tags and validity rules, on hand-built rows.

Each blank case runs with both '' and NULL; nothing is trimmed.
"""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from cityblotter.functions import profiling as P
from cityblotter.functions import rules as R
from cityblotter.functions.locations import location_class


def evaluate(spark, values, expr_fn):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    return [r[0] for r in df.select(expr_fn(F.col("v"))).collect()]


TAG_CASES = [
    (P.base_int, "INT", ["12", "-7", " 12 ", "99999999999999999999", "+3"], ["1.0", "1e2", "abc", "", None]),
    (P.base_date, "Date", ["1/5/2010", "0/5/2010", "99/99/2010"], ["2010-01-05", "01/05/10", "", None]),
    (P.semantic_date, "Complaint Date", ["1/5/2010", "00/00/2010", "10/10/2010"], ["0/5/2010", "5/0/2010", ""]),
    (P.semantic_borough, "Borough name", ["BRONX", "STATEN ISLAND", "12345"], ["SOHO", "STATEN ISLANDS", "", None]),
    (P.semantic_status, "Crime Status", ["X", "COMPLETED"], ["INCOMPLETE", "", None]),
    (P.semantic_crime_type, "Crime Type", ["FELONY", "MISDEMEANOR"], ["THEFT", "MISDEMEANORS", None]),
    (P.semantic_code, "Offense Key Code", ["000", "999"], ["99", "1000", "1A1", None]),
]


@pytest.mark.parametrize("fn,label,tagged,untagged", TAG_CASES, ids=[c[1] for c in TAG_CASES])
def test_type_tags(spark, fn, label, tagged, untagged):
    assert evaluate(spark, tagged, fn) == [label] * len(tagged)
    assert label not in evaluate(spark, untagged, fn)


def labels(spark, rule, values):
    return evaluate(spark, values, rule.label)


RULE_CASES = [
    (R.complaint_number_rule(), ["100000001", "999999998"], ["100000000", "999999999", "012345678", "12345678X"]),
    (R.report_date_rule(), ["01/01/2006", "12/31/2015", "02/29/2012"],
     ["12/31/2005", "01/01/2016", "02/29/2011", "1/5/2010", "01/05/2010 ", "02/30/2010"]),
    (R.presence(), ["08:30:00", "25:61:00", "abc", " "], []),
    (R.digit_code(3, *R.CORE_KEY_CODE_RANGE), ["101", "899"], ["100", "900", "0101", "１０１"]),
    (R.digit_code(3, *R.FULL_OFFENSE_CODE_RANGE), ["101", "900", "998"], ["100", "999"]),
    (R.domain(R.BOROUGHS), ["BRONX", "Queens", "staten island"], [" BRONX", "NEWARK", " ", "STATEN IS."]),
    (R.domain(R.AGENCIES), ["NYPD", "nypd", "DOITT"], [" NYPD", "FDNY", "3-1-1"]),
    (R.coordinate_lenient(90), ["40.7", "-40", "90", "abc"], ["0", "40", "89"]),
    (R.coordinate_lenient(180), ["-73.9", "-73", "180"], ["73", "179"]),
    (R.coordinate_strict(90), ["40", "-89.999", "0.5", "+12.25"], ["90", "-90", "abc", "1e1", " 40", "90.0"]),
    (R.clock_time_strict(), ["00:00:00", "23:59:59"], ["24:00:00", "12:00", "25:61:00", "1:00:00"]),
]


@pytest.mark.parametrize("rule,valid,invalid", RULE_CASES)
def test_rule_labels(spark, rule, valid, invalid):
    assert labels(spark, rule, valid) == ["VALID"] * len(valid)
    assert labels(spark, rule, invalid) == ["INVALID"] * len(invalid)


@pytest.mark.parametrize("blank", ["", None])
def test_blank_labels(spark, blank):
    assert labels(spark, R.core_rules()["cmplnt_num"], [blank]) == ["INVALID"]
    assert labels(spark, R.full_rules()["cmplnt_num"], [blank]) == ["NULL"]
    assert labels(spark, R.core_rules()["boro_nm"], [blank]) == ["NULL"]
    end_date = R.full_rules()["cmplnt_to_dt"]
    assert labels(spark, end_date, [blank]) == ["not defined"]
    assert evaluate(spark, [blank], end_date.passes) == [True]
    assert evaluate(spark, [blank], R.full_rules()["cmplnt_to_tm"].passes) == [False]
    assert labels(spark, R.park_rule(), [blank]) == ["Not a park"]
    assert labels(spark, R.housing_rule(), [blank]) == ["Not a hadevelopt"]


def test_gates_never_null(spark):
    values = ["", None, " ", "abc", "101", "01/05/2010"]
    for name, rule in {**R.core_rules(), **R.full_rules(strict=True), **R.service_request_rules()}.items():
        assert None not in evaluate(spark, values, rule.passes), name


def test_location_classes(spark):
    values = ["House and Store", "Club/Bar/Restaurant", "Street/Sidewalk", "Restaurant", "", None,
              "Residential Building/House", "House of Worship", "curb", "Store/Commercial", "Highway"]
    assert evaluate(spark, values, location_class) == [
        "RESIDENTIAL", "COMMERCIAL", "OUTDOORS/ROADSIDE", "OTHER", "OTHER", "OTHER",
        "RESIDENTIAL", "RESIDENTIAL", "OUTDOORS/ROADSIDE", "COMMERCIAL", "OTHER",
    ]
