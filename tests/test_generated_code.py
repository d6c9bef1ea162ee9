"""Gated plans compile: the JVM leaves methods of more than 8,000 bytes uncompiled, which makes them slow."""

import pytest

from cityblotter.plans import complaints, quality, trends
from tests.conftest import data_dir

LONGEST_COMPILED = 8000
QUERIES = [
    complaints.annotate_full_complaints, complaints.clean_full_complaints, complaints.strict_clean_full_complaints,
    complaints.fill_missing_complaint_values, complaints.quarantine_rejected_complaints,
    quality.late_report_share_by_premises, trends.grid_cell_hotspots,
]


@pytest.mark.parametrize("query", QUERIES, ids=lambda q: q.__name__)
def test_generated_methods_are_short_enough_to_be_compiled(spark, query):
    debug = getattr(getattr(spark._jvm.org.apache.spark.sql.execution.debug, "package$"), "MODULE$")
    adaptive = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")  # adaptive plans have no code before they run
    try:
        plan = query(spark, data_dir("sf0.001"))._jdf.queryExecution().executedPlan()
        stages = debug.codegenStringSeq(plan)
        sizes = [stages.apply(i)._3().maxMethodCodeSize() for i in range(stages.size())]
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", adaptive)
    assert sizes and max(sizes) <= LONGEST_COMPILED
