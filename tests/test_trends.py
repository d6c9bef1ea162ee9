"""Open-ended outputs checked by their shape and their defining properties."""

from __future__ import annotations

from pyspark.sql import functions as F

from cityblotter.functions.calendar import padded_date
from cityblotter.plans import complaints as C
from cityblotter.plans import trends as T
from cityblotter.sources.tables import read_complaints
from tests.conftest import data_dir


def test_forecast_covers_next_year(spark):
    path = data_dir("sf0.01")
    out = T.forecast_monthly_complaints_by_borough(spark, path)
    last_year = C.core_complaints(spark, path).select(F.max(F.year(padded_date("rpt_dt")))).first()[0]
    boroughs = C.core_complaints(spark, path).select(F.upper("boro_nm")).distinct().count()
    rows = out.collect()
    assert len(rows) == 12 * boroughs
    assert {r["month"].year for r in rows} == {last_year + 1}
    assert all(r["month"].day == 1 for r in rows)
    assert all(r["forecast_n"] >= 0 and r["trend_n"] >= 0 for r in rows)
    factors = out.groupBy("boro_nm").agg(F.avg("seasonal_factor").alias("f")).collect()
    assert all(0.5 < r["f"] < 1.5 for r in factors)


def test_full_annotation_has_45_tags(spark):
    path = data_dir("odd")
    annotated = C.annotate_full_complaints(spark, path)
    tags = [c for c in annotated.columns if c.endswith(("_base_type", "_semantic_type", "_validity"))]
    assert len(tags) == 45 and len(annotated.columns) == 24 + 45
    assert annotated.count() == read_complaints(spark, path).count()
    values = annotated.select(F.explode(F.array(*[F.col(t) for t in tags])).alias("v")).distinct().collect()
    allowed = {"STRING", "INT", "Date", "Other", "Complaint Date", "Borough name", "Crime Status", "Crime Type",
               "Offense Key Code", "VALID", "INVALID", "NULL", "not defined"}
    assert {r["v"] for r in values} <= allowed
