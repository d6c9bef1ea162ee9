"""Physical plans: cleaners are single-stage, counts read only the columns
they need, aggregation is partial before the shuffle, and no plan runs Python."""

from __future__ import annotations

import pytest

from cityblotter.plans import complaints as C
from cityblotter.plans import incidents as I
from cityblotter.plans import reports as R
from cityblotter.plans import service_requests as S
from cityblotter.plans import trends as T
from tests.conftest import data_dir


def physical(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")


@pytest.mark.parametrize("fn", [
    C.clean_core_complaints, C.clean_full_complaints, C.strict_clean_full_complaints,
    C.annotate_core_complaints, C.annotate_full_complaints, C.quarantine_rejected_complaints,
    C.fill_missing_complaint_values, S.clean_service_requests, S.quarantine_rejected_service_requests,
])
def test_cleaners_do_not_shuffle(spark, fn):
    plan = physical(fn(spark, data_dir("sf0.01")))
    assert "Exchange" not in plan
    assert not any(p in plan for p in PYTHON_NODES)


@pytest.mark.parametrize("fn", [
    C.complaints_by_law_borough, C.complaints_by_key_code, C.complaint_validity_summary,
    T.dedupe_exact_complaint_copies, T.repeated_complaint_numbers, T.approx_distinct_complaint_numbers_by_borough,
    T.approx_report_lag_quantiles, T.grid_cell_hotspots, R.report_top_offenses, R.report_per_capita,
    I.incidents_by_type_location, I.repeated_incident_ids, S.police_requests_by_location_class,
    S.top_complaint_types_per_borough,
])
def test_aggregates_are_partial_and_jvm_only(spark, fn):
    df = fn(spark, data_dir("sf0.01"))
    plan = df._jdf.queryExecution().optimizedPlan().toString()
    executed = physical(df)
    assert not any(p in executed for p in PYTHON_NODES)
    if "Aggregate" in plan:
        assert "partial_" in executed


def test_count_scan_reads_only_needed_columns(spark):
    df = I.homicides_by_year(spark, data_dir("sf0.01"))
    plan = physical(df)
    # The type filter rules out header copies, so the header test folds away and
    # the scan reads two columns with the equality pushed into Parquet.
    assert "PushedFilters: [EqualTo(primarytype,HOMICIDE)]" in plan
    assert "ReadSchema: struct<primarytype:string,year_t:string>" in plan
    df = S.police_requests_by_location_class(spark, data_dir("sf0.01"))
    plan = physical(df)
    assert "ReadSchema: struct<agency:string,location_type:string>" in plan


def test_top_k_per_group_limits_before_the_shuffle(spark):
    plan = physical(R.top_offense_codes_per_borough(spark, data_dir("sf0.01")))
    assert "WindowGroupLimit" in plan


def test_full_cleaner_counts_skip_free_text(spark):
    spark.conf.set("spark.sql.maxMetadataStringLength", "100000")
    plan = physical(C.complaints_by_premises(spark, data_dir("sf0.01")))
    read = plan.split("ReadSchema: struct<", 1)[1].split(">", 1)[0]
    assert "pd_desc" not in read and "ofns_desc" not in read and "premises_desc" in read


def test_incident_counts_read_only_their_columns(spark):
    spark.conf.set("spark.sql.maxMetadataStringLength", "100000")
    plan = physical(I.incidents_by_type(spark, data_dir("sf0.01")))
    schemas = [part.split(">", 1)[0] for part in plan.split("ReadSchema: struct<")[1:]]
    assert "primarytype:string" in schemas
    # The header branch reads every column, but only where pushed equality
    # filters let Parquet statistics keep a row group.
    assert "EqualNullSafe(id,ID)" in plan
