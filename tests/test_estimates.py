"""Sketches, sampling and clustering, checked against brute force."""

from __future__ import annotations

import math
from decimal import ROUND_FLOOR, Decimal

import pytest
from pyspark.sql import functions as F

from cityblotter.functions.calendar import padded_date
from cityblotter.operators.spatial import decimal_in_range, floor_scaled
from cityblotter.plans import complaints as C
from cityblotter.plans import incidents as I
from cityblotter.plans import trends as T
from cityblotter.functions.text import is_blank
from tests.conftest import data_dir

FOLDERS = ["sf0.01", "odd"]


@pytest.mark.parametrize("folder", FOLDERS)
def test_distinct_complaint_numbers_within_five_percent(spark, folder):
    path = data_dir(folder)
    exact = C.core_complaints(spark, path).groupBy(F.upper("boro_nm").alias("boro_nm")).agg(
        F.count(F.lit(1)).alias("n"), F.countDistinct("cmplnt_num").alias("d"))
    est = T.approx_distinct_complaint_numbers_by_borough(spark, path)
    rows = exact.join(est, "boro_nm").collect()
    assert len(rows) == exact.count()
    for r in rows:
        assert r["n"] == est.where(F.col("boro_nm") == r["boro_nm"]).first()["n"]
        assert abs(r["approx_distinct"] - r["d"]) <= 0.05 * r["d"]


@pytest.mark.parametrize("folder", FOLDERS)
def test_distinct_blocks_within_five_percent(spark, folder):
    path = data_dir(folder)
    rows = I.incidents(spark, path).where(~is_blank("block"))
    exact = {r[0]: r[1] for r in rows.groupBy("primarytype").agg(F.countDistinct("block")).collect()}
    for r in I.approx_distinct_blocks_per_type(spark, path).collect():
        assert abs(r["approx_blocks"] - exact[r["primarytype"]]) <= 0.05 * exact[r["primarytype"]]


@pytest.mark.parametrize("folder", FOLDERS)
def test_lag_quantiles_within_rank_error(spark, folder):
    path = data_dir(folder)
    lags = C.core_complaints(spark, path).select(
        F.upper("law_cat_cd").alias("level"),
        F.datediff(padded_date("rpt_dt"), padded_date("cmplnt_fr_dt")).alias("lag"),
    ).collect()
    by_level: dict[str, list[int]] = {}
    for r in lags:
        by_level.setdefault(r["level"], []).append(r["lag"])
    for r in T.approx_report_lag_quantiles(spark, path).collect():
        values = by_level[r["law_cat_cd"]]
        n = len(values)
        assert r["n"] == n
        for q, name in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            v = r[name]
            assert v in values
            assert sum(x < v for x in values) <= q * n + 0.01 * n
            assert sum(x <= v for x in values) >= q * n - 0.01 * n


@pytest.mark.parametrize("folder", FOLDERS)
def test_frequent_premises(spark, folder):
    path = data_dir(folder)
    kept = C.full_complaints(spark, path)
    total = kept.count()
    exact = {r[0]: r[1] for r in kept.where(~is_blank("premises_desc")).groupBy("premises_desc").count().collect()}
    listed = {r["premises_desc"]: r["est_n"] for r in T.approx_top_premises(spark, path).collect()}
    for p, n in exact.items():
        if n >= 0.01 * total:
            assert p in listed
        if n < 0.005 * total:
            assert p not in listed
    for p, est in listed.items():
        assert abs(est - exact[p]) <= 0.001 * total


@pytest.mark.parametrize("folder", FOLDERS)
def test_stratified_sample(spark, folder):
    path = data_dir(folder)
    kept = C.core_complaints(spark, path)
    sample = T.stratified_sample_complaints(spark, path)
    assert sample.exceptAll(kept).count() == 0
    sizes = {r[0]: r[1] for r in kept.groupBy(F.upper("boro_nm")).count().collect()}
    taken = {r[0]: r[1] for r in sample.groupBy(F.upper("boro_nm")).count().collect()}
    for stratum, m in sizes.items():
        slack = 4 * math.sqrt(0.01 * 0.99 * m) + 1
        assert abs(taken.get(stratum, 0) - 0.01 * m) <= slack
    again = T.stratified_sample_complaints(spark, path)
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, sample.collect()))


def test_floor_scaled_is_exact(spark):
    values = ["40.646354757", "-73.956150829", "40", "-40", "-0.00", "0.001", "-0.001",
              "+12.345", "89.999999999999999999999", "-179.990000000000000000001", "90", "-180.0"]
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = [r[0] for r in df.select(floor_scaled("v")).collect()]
    want = [int((Decimal(v) * 100).to_integral_value(rounding=ROUND_FLOOR)) for v in values]
    assert got == want
    ranges = df.select(decimal_in_range("v", 90)).collect()
    assert [r[0] for r in ranges] == [True, True, True, True, True, True, True, True, True, False, True, False]


@pytest.mark.parametrize("folder", ["sf0.01"])
def test_clusters_are_a_kmeans_fixed_point(spark, folder):
    path = data_dir(folder)
    clusters = T.complaint_hotspot_clusters(spark, path).collect()
    points = T._located_full(spark, path).select(
        F.col("latitude").cast("double").alias("x"), F.col("longitude").cast("double").alias("y")
    ).collect()
    centres = [(r["center_lat"], r["center_lon"]) for r in sorted(clusters, key=lambda r: r["cluster"])]
    assert [r["cluster"] for r in sorted(clusters, key=lambda r: r["cluster"])] == list(range(len(centres)))
    assert len(centres) == min(10, len({(p.x, p.y) for p in points}))
    members: dict[int, list] = {i: [] for i in range(len(centres))}
    for p in points:
        d = [(p.x - cx) ** 2 + (p.y - cy) ** 2 for cx, cy in centres]
        best = min(d)
        nearest = [i for i, v in enumerate(d) if v - best <= 1e-12]
        members[nearest[0]].append(p)
    sizes = {r["cluster"]: r["n"] for r in clusters}
    assert sum(sizes.values()) == len(points)
    for i, (cx, cy) in enumerate(centres):
        assert members[i], "empty cluster"
        mx = sum(p.x for p in members[i]) / len(members[i])
        my = sum(p.y for p in members[i]) / len(members[i])
        assert abs(mx - cx) <= 1e-6 and abs(my - cy) <= 1e-6
        assert sizes[i] == len(members[i])
