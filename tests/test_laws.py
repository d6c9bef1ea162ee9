"""Laws that tie the jobs together, checked on the odd-rows folder."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from cityblotter.functions.rules import all_pass, core_rules, service_request_rules
from cityblotter.operators import cleaning
from cityblotter.plans import complaints as C
from cityblotter.plans import reports as R
from cityblotter.plans import service_requests as S
from cityblotter.plans import trends as T
from cityblotter.schemas import CORE_COLUMNS
from cityblotter.sources.tables import read_complaints, read_service_requests
from tests.conftest import as_multiset, data_dir

ODD = "odd"


@pytest.fixture(scope="module")
def odd():
    return data_dir(ODD)


def total(df, col="n"):
    return df.agg(F.sum(col)).first()[0]


def test_counts_sum_to_kept_rows(spark, odd):
    kept = C.core_complaints(spark, odd).count()
    for fn in (C.complaints_by_day_of_month, C.complaints_by_month, C.complaints_by_weekday,
               C.complaints_by_law_category, C.complaints_by_law_borough, C.complaints_by_key_code,
               C.complaints_by_key_code_borough, C.complaints_by_borough, C.complaints_by_year_month,
               C.complaints_by_year_law_category):
        assert total(fn(spark, odd)) == kept, fn.__name__
    assert total(T.dedupe_exact_complaint_copies(spark, odd), "copies") == kept


def test_two_key_counts_roll_up(spark, odd):
    by_pair = C.complaints_by_law_borough(spark, odd).groupBy("law_cat_cd").agg(F.sum("n").alias("n"))
    assert as_multiset(by_pair.collect()) == as_multiset(C.complaints_by_law_category(spark, odd).collect())
    by_code = C.complaints_by_key_code_borough(spark, odd).groupBy("ky_cd").agg(F.sum("n").alias("n"))
    assert as_multiset(by_code.collect()) == as_multiset(C.complaints_by_key_code(spark, odd).collect())


def test_first_row_group_survives(spark, odd):
    """The group of the first row read is counted like any other."""
    first = C.core_complaints(spark, odd).first()
    counts = {r["law_cat_cd"]: r["n"] for r in C.complaints_by_law_category(spark, odd).collect()}
    assert counts.get(first["law_cat_cd"], 0) >= 1


def test_cleaning_is_idempotent_and_keeps_text(spark, odd):
    kept = C.core_complaints(spark, odd)
    again = cleaning.clean(kept, core_rules(), CORE_COLUMNS)
    assert as_multiset(again.collect()) == as_multiset(kept.collect())
    raw = read_complaints(spark, odd).select(*CORE_COLUMNS)
    assert kept.exceptAll(raw).count() == 0


def test_clean_and_quarantine_split_the_input(spark, odd):
    raw = read_complaints(spark, odd)
    kept = cleaning.clean(raw, core_rules(), CORE_COLUMNS).count()
    rejected = cleaning.quarantine_core_complaints(raw)
    assert kept + rejected.count() == raw.count()
    assert rejected.where(F.size("failed_rules") == 0).count() == 0
    assert rejected.where(all_pass(core_rules())).count() == 0


def test_service_annotation_agrees_with_cleaner(spark, odd):
    annotated = S.annotate_service_requests(spark, odd)
    all_valid = annotated.where(
        (F.col("agency_validity") == "VALID") & (F.col("location_type_validity") == "VALID")
        & (F.col("borough_validity") == "VALID")
    ).select("agency", "location_type", "borough")
    raw = read_service_requests(spark, odd)
    kept = cleaning.clean(raw, service_request_rules(), ["agency", "location_type", "borough"])
    assert as_multiset(all_valid.collect()) == as_multiset(kept.collect())


def test_validity_summary_sums_to_rows(spark, odd):
    rows = read_complaints(spark, odd).count()
    summary = C.complaint_validity_summary(spark, odd).groupBy("column_name").agg(F.sum("n").alias("n"))
    assert {r["n"] for r in summary.collect()} == {rows}


def test_fill_missing_is_idempotent(spark, odd):
    once = C.fill_missing_complaint_values(spark, odd)
    twice = cleaning.fill_missing_complaint_values(once)
    assert as_multiset(once.collect()) == as_multiset(twice.collect())
    for c in ("cmplnt_to_dt", "parks_nm", "hadevelopt"):
        assert once.where(F.col(c).isNull() | (F.col(c) == "")).count() == 0


def test_reports_agree_with_counts(spark, odd):
    kept = C.core_complaints(spark, odd).count()
    grid = R.report_borough_law_grid(spark, odd)
    assert grid.count() == 15 and total(grid) == kept
    assert total(R.report_per_capita(spark, odd), "offences") == kept
    top = R.report_top_offenses(spark, odd).orderBy("rank").collect()
    assert [r["rank"] for r in top] == list(range(1, len(top) + 1))
    assert all(a["n"] >= b["n"] for a, b in zip(top, top[1:]))
    unnamed = {r["ky_cd"] for r in R.unnamed_offense_codes(spark, odd).collect()}
    assert {r["ky_cd"] for r in top if r["description"] is None} <= unnamed
    shares = R.chart_feed_shares(spark, odd)
    assert shares.where((F.col("share") <= 0) | (F.col("share") > 1)).count() == 0


def test_trailing_totals_cover_the_month(spark, odd):
    rolling = T.rolling_12_month_complaints_by_borough(spark, odd)
    assert rolling.where(F.col("trailing_12") < F.col("n")).count() == 0


def test_row_order_does_not_matter(spark, odd):
    raw = read_complaints(spark, odd)
    shuffled = raw.repartition(7, F.rand(3))
    a = cleaning.clean_core_complaints(raw).groupBy("boro_nm").count()
    b = cleaning.clean_core_complaints(shuffled).groupBy("boro_nm").count()
    assert as_multiset(a.collect()) == as_multiset(b.collect())


def test_per_capita_without_population(spark, tmp_path):
    """A borough with population 0 or no population row gets NULL ratios."""
    import shutil

    folder = tmp_path / "tables"
    folder.mkdir()
    for name in ("complaints_raw", "offense_names"):
        shutil.copy(f"{data_dir(ODD)}/{name}.parquet", folder / f"{name}.parquet")
    # Made-up population rows: one zero, one missing borough (QUEENS).
    spark.createDataFrame(
        [("BRONX", 0), ("BROOKLYN", 2500000), ("MANHATTAN", 1600000), ("STATEN ISLAND", 470000)],
        "boro_nm string, population long",
    ).write.parquet(str(folder / "population.parquet"))
    rows = {r["boro_nm"]: r for r in R.report_per_capita(spark, str(folder)).collect()}
    assert rows["BRONX"]["offences_per_resident"] is None and rows["BRONX"]["residents_per_offence"] is None
    assert rows["QUEENS"]["population"] is None and rows["QUEENS"]["residents_per_offence"] is None
    assert rows["BROOKLYN"]["offences_per_resident"] > 0
