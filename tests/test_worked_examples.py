"""Queries on a few made-up rows, with results worked out by hand."""

from __future__ import annotations

import datetime
import math
import random

import pytest

from cityblotter.operators import cleaning
from cityblotter.plans import complaints as C
from cityblotter.plans import reports, trends, versions
from cityblotter.plans import service_requests as S
from cityblotter.schemas import (
    COMPLAINT_COLUMNS,
    COMPLAINT_EXPORT_SCHEMA,
    INCIDENT_COLUMNS,
    SERVICE_REQUEST_COLUMNS,
    text_schema,
)

DATE = datetime.date
# 5 January 2010 is a Tuesday.
COMPLAINT = {
    "cmplnt_num": "100000001", "cmplnt_fr_dt": "01/05/2010", "cmplnt_fr_tm": "10:00:00", "cmplnt_to_tm": "11:00:00",
    "rpt_dt": "01/06/2010", "ky_cd": "341", "pd_cd": "998", "crm_atpt_cptd_cd": "COMPLETED", "law_cat_cd": "FELONY",
    "boro_nm": "BRONX", "loc_of_occur": "INSIDE", "x_coord": "1000000", "y_coord": "200000", "latitude": "40.8",
    "longitude": "-73.9",
}
REQUEST = {"unique_key": "1", "created_date": "01/15/2012 10:00:00 AM", "agency": "NYPD", "location_type": "Street", "borough": "BRONX"}
INCIDENT = {"id": "1", "primarytype": "BURGLARY", "block": "A ST", "date_t": "01/01/2002 12:00:00 AM", "xcoordinate": "0", "ycoordinate": "0"}
TABLES = {
    "complaints_raw": (COMPLAINT_COLUMNS, COMPLAINT),
    "service_requests_raw": (SERVICE_REQUEST_COLUMNS, REQUEST),
    "incidents": (INCIDENT_COLUMNS, INCIDENT),
}


@pytest.fixture
def given(spark, tmp_path):
    """Write tables of rows that differ from a valid one as stated; return their folder."""

    def write(**tables):
        for name, changes in tables.items():
            columns, valid = TABLES[name]
            rows = [tuple((valid | change).get(c) for c in columns) for change in changes]
            spark.createDataFrame(rows, text_schema(columns)).write.parquet(str(tmp_path / f"{name}.parquet"))
        return str(tmp_path)

    return write


def result(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_weekdays_and_hours(spark, given):
    path = given(complaints_raw=[{}, {}, {"cmplnt_fr_tm": "24:00:00"}, {"cmplnt_fr_dt": "01/04/2010", "cmplnt_fr_tm": "23:59:59"}])
    assert result(C.complaints_by_weekday_hour(spark, path)) == [(0, 23, 1), (1, 10, 2)]


def test_a_report_is_late_after_30_days(spark, given):
    path = given(complaints_raw=[{"rpt_dt": "02/04/2010"}, {"rpt_dt": "02/05/2010", "law_cat_cd": "felony"}])
    assert result(C.report_lag_by_law_category(spark, path)) == [("FELONY", 2, 30.5, 31, 0.5)]


def test_attempts_in_any_case(spark, given):
    path = given(complaints_raw=[{}, {"crm_atpt_cptd_cd": "attempted"}, {"crm_atpt_cptd_cd": "TRIED"}])
    assert result(C.attempted_share_by_key_code(spark, path)) == [("341", 2, 1, 0.5)]


def test_a_space_is_a_place_name_and_a_blank_is_not(spark, given):
    path = given(complaints_raw=[{"parks_nm": ""}, {"parks_nm": " "}, {"parks_nm": "ELM PARK", "hadevelopt": "OAK HOUSES"}])
    assert result(C.park_and_housing_complaints(spark, path)) == [
        ("housing", "OAK HOUSES", 1), ("park", " ", 1), ("park", "ELM PARK", 1)]


def test_one_busy_day_in_eleven_is_an_anomaly(spark, given):
    days = [{"rpt_dt": f"01/{day:02d}/2010"} for day in [*range(10, 21), 20, 20]]
    (row,) = trends.daily_count_anomalies(spark, given(complaints_raw=days)).collect()
    assert (row.boro_nm, row.day, row.n) == ("BRONX", DATE(2010, 1, 20), 3)
    assert (row["mean"], row.sd, row.z) == pytest.approx((13 / 11, 2 * math.sqrt(10) / 11, math.sqrt(10)))


def test_hours_to_resolution_cross_midnight(spark, given):
    times = [("01/01/2012 11:30:00 PM", "01/02/2012 12:30:00 AM"), ("01/01/2012 12:00:00 PM", "01/01/2012 03:00:00 PM"),
             ("01/02/2012 10:00:00 AM", "01/01/2012 10:00:00 AM")]
    path = given(service_requests_raw=[{"created_date": a, "closed_date": b, "agency": "nypd"} for a, b in times])
    assert result(S.service_request_resolution_hours(spark, path)) == [("NYPD", 2, 2.0, 3.0)]


def test_every_borough_is_compared(spark, given):
    path = given(complaints_raw=[{}, {"boro_nm": "bronx"}], service_requests_raw=[{}, {"borough": "QUEENS"}, {"agency": "FDNY"}])
    assert result(reports.complaints_vs_requests_by_borough(spark, path)) == [
        ("BRONX", 2, 1, 0.5), ("BROOKLYN", 0, 0, None), ("MANHATTAN", 0, 0, None), ("QUEENS", 0, 1, None),
        ("STATEN ISLAND", 0, 0, None)]


def test_each_rule_judges_its_own_column(spark):
    wrong = {
        "cmplnt_num": "999999999", "cmplnt_fr_dt": "12/31/2005", "cmplnt_to_dt": "1/5/2010", "rpt_dt": "01/01/2016",
        "ky_cd": "999", "pd_cd": "100", "crm_atpt_cptd_cd": "FELONY", "law_cat_cd": "COMPLETED", "boro_nm": "INSIDE",
        "loc_of_occur": "BRONX", "latitude": "89", "longitude": "179",
    }
    # Values at the very edge of what is valid.
    edge = COMPLAINT | {"cmplnt_num": "999999998", "cmplnt_fr_dt": "01/01/2006", "rpt_dt": "12/31/2015", "ky_cd": "101",
                        "latitude": "90", "longitude": "180"}
    rows = [edge, *(edge | {column: value} for column, value in wrong.items())]
    table = spark.createDataFrame([tuple(r.get(c) for c in COMPLAINT_COLUMNS) for r in rows], text_schema(COMPLAINT_COLUMNS))
    first, *others = cleaning.annotate_full_complaints(table).collect()
    labels = {c: first[c] for c in first.asDict() if c.endswith("_validity")}
    assert labels.pop("cmplnt_to_dt_validity") == "not defined"
    assert len(labels) == 15 and set(labels.values()) == {"VALID"}
    for column, row in zip(wrong, others, strict=True):
        assert [c for c in row.asDict() if row[c] == "INVALID"] == [f"{column}_validity"]


def test_open_requests_count_once_until_they_close(spark, given):
    path = given(service_requests_raw=[
        {"closed_date": "03/01/2012 12:00:00 AM"}, {"closed_date": "02/01/2012 09:00:00 AM"},
        {"unique_key": "2", "created_date": "02/10/2012 10:00:00 AM", "closed_date": ""},
        {"unique_key": "3", "created_date": "03/05/2012 10:00:00 AM", "closed_date": "03/06/2012 10:00:00 AM"},
        {"unique_key": "4", "created_date": "02/10/2012 10:00:00 AM", "closed_date": "01/20/2012 10:00:00 AM"},
        {"unique_key": "5", "closed_date": "soon"},
    ])
    assert result(S.open_service_requests_by_month_end(spark, path)) == [
        ("NYPD", DATE(2012, 1, 31), 1), ("NYPD", DATE(2012, 2, 29), 2), ("NYPD", DATE(2012, 3, 31), 1)]


def test_spelling_and_borough_are_repaired(spark, given):
    path = given(complaints_raw=[
        {"precinct_cd": "44"},
        {"cmplnt_num": " 100000002 ", "cmplnt_fr_dt": "1/5/2010", "rpt_dt": "2010-01-06", "boro_nm": None, "precinct_cd": "44"},
        {"boro_nm": "", "precinct_cd": ""}, {"boro_nm": "Bronx ", "ky_cd": "1A1"},
    ])
    (row,) = versions.repair_rejected_complaints(spark, path).collect()
    assert (row.cmplnt_num, row.cmplnt_fr_dt, row.rpt_dt, row.boro_nm) == ("100000002", "01/05/2010", "01/06/2010", "BRONX")
    assert row.repaired_columns == ["cmplnt_num", "cmplnt_fr_dt", "rpt_dt", "boro_nm"]


def test_a_return_to_old_details_starts_a_new_period(spark, tmp_path):
    def export(number, borough):
        return (number, DATE(2014, 1, number), "100000001", "01/05/2010", "10:00:00", "01/06/2010", "341", "COMPLETED", "FELONY", borough)

    rows = [export(4, ""), export(1, None), export(2, ""), export(3, "BRONX")]
    spark.createDataFrame(rows, COMPLAINT_EXPORT_SCHEMA).write.parquet(str(tmp_path / "complaint_exports.parquet"))
    history = versions.complaint_change_history(spark, str(tmp_path))
    assert result(history.select("version", "valid_from", "valid_to", "exports", "boro_nm")) == [
        (1, DATE(2014, 1, 1), DATE(2014, 1, 3), 2, None), (2, DATE(2014, 1, 3), DATE(2014, 1, 4), 1, "BRONX"),
        (3, DATE(2014, 1, 4), None, 1, None)]
