"""The written batch outputs read back to the same results as the queries."""

from __future__ import annotations

import pytest
from pyspark.errors import AnalysisException

from cityblotter import jobs
from cityblotter.plans import service_requests as S
from cityblotter.plans.exports import publish_incident_queries_json_to
from tests.conftest import as_multiset, data_dir


def test_request_job(spark, tmp_path):
    src, out = data_dir("odd"), str(tmp_path / "req")
    jobs.clean_requests(spark, src, out)
    stored = spark.read.parquet(f"{out}/{jobs.REQUEST_TABLE}")
    assert as_multiset(stored.collect()) == as_multiset(S.clean_service_requests(spark, src).collect())


def test_dashboard_job_reads_narrow_columns(spark, tmp_path):
    from cityblotter.plans import incidents as I

    src, out = data_dir("odd"), str(tmp_path / "dash")
    publish_incident_queries_json_to(spark, src, out)
    rows = spark.read.parquet(f"{out}/incident_rows")
    assert rows.count() == I.incidents(spark, src).count()
    counts = I.incidents_by_type_of(rows)
    plan = counts._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<primarytype:string>" in plan
    back = spark.read.schema("primarytype string, n long").json(f"{out}/incidents_by_type")
    assert as_multiset(back.collect()) == as_multiset(I.incidents_by_type(spark, src).collect())


def test_command_line_runs_a_job(spark, tmp_path):
    out = str(tmp_path / "cli")
    jobs.main(["clean-requests", data_dir("odd"), out])
    stored = spark.read.parquet(f"{out}/{jobs.REQUEST_TABLE}")
    assert stored.count() == S.clean_service_requests(spark, data_dir("odd")).count()


def test_jobs_never_overwrite(spark, tmp_path):
    out = str(tmp_path / "twice")
    jobs.clean_requests(spark, data_dir("odd"), out)
    with pytest.raises(AnalysisException, match="already exists"):
        jobs.clean_requests(spark, data_dir("odd"), out)
