"""Complaint analytics: repeats, monthly trends, anomalies, hotspots, sketches,
sampling and forecasts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cityblotter.functions.calendar import padded_date
from cityblotter.functions.text import blank_to_null
from cityblotter.operators.counting import count_by, top_k
from cityblotter.operators.duplicates import collapse_copies, repeated_keys
from cityblotter.operators.sketches import (
    approx_distinct_per_group,
    approx_quantiles_per_group,
    bernoulli_sample,
    frequent_items,
)
from cityblotter.operators.spatial import decimal_in_range, floor_scaled, kmeans_fixed_point
from cityblotter.operators.timeseries import (
    change_from_previous_month,
    monthly_counts,
    high_days,
    seasonal_trend_forecast,
    trailing_total,
)
from cityblotter.plans import complaints as C
from cityblotter.schemas import CORE_COLUMNS

ANOMALY_Z = 3.0
HOTSPOT_CELLS = 20
CLUSTERS = 10
SAMPLE_FRACTION = 0.01
SAMPLE_SEED = 20170501
PREMISES_MIN_SHARE = 0.01


def dedupe_exact_complaint_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Kept core complaints with exact copies collapsed, counting the copies."""
    return collapse_copies(C.core_complaints(spark, data_dir), CORE_COLUMNS)


DEDUPE_EXACT_COMPLAINT_COPIES_SQL = f"""
SELECT cmplnt_num, cmplnt_fr_dt, cmplnt_fr_tm, rpt_dt, ky_cd, crm_atpt_cptd_cd, law_cat_cd, boro_nm,
       count(*) AS copies
FROM ({C.CLEAN_CORE_COMPLAINTS_SQL}) AS kept GROUP BY ALL
"""


def repeated_complaint_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Complaint numbers on two or more raw rows and their distinct versions."""
    return repeated_keys(C.raw_complaints(spark, data_dir), "cmplnt_num", skip_blank=True)


REPEATED_COMPLAINT_NUMBERS_SQL = f"""
SELECT cmplnt_num, count(*) AS rows, count(DISTINCT r) AS versions
FROM ({C.DROP_COMPLAINT_HEADER_COPIES_SQL}) AS r
WHERE coalesce(cmplnt_num, '') <> '' GROUP BY cmplnt_num HAVING count(*) >= 2
"""


def _borough_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Kept complaints per upper-cased borough and report month."""
    kept = C.core_complaints(spark, data_dir)
    return monthly_counts(kept, [F.upper("boro_nm").alias("boro_nm")], padded_date("rpt_dt"))


def rolling_12_month_complaints_by_borough(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per borough and report month: the month's count and the trailing 12-month total."""
    series = trailing_total(_borough_months(spark, data_dir), ["boro_nm"], 12, out="trailing_12")
    return series.select("boro_nm", "month", "n", F.col("trailing_12").cast("bigint"))


_BOROUGH_MONTHS_SQL = f"""
SELECT upper(boro_nm) AS boro_nm, CAST(date_trunc('month', strptime(rpt_dt, '%m/%d/%Y')) AS DATE) AS month,
       count(*) AS n
FROM ({C.CLEAN_CORE_COMPLAINTS_SQL}) AS kept GROUP BY 1, 2
"""

ROLLING_12_MONTH_COMPLAINTS_BY_BOROUGH_SQL = f"""
WITH m AS ({_BOROUGH_MONTHS_SQL})
SELECT a.boro_nm, a.month, a.n, sum(b.n)::BIGINT AS trailing_12
FROM m AS a JOIN m AS b ON a.boro_nm = b.boro_nm AND b.month <= a.month AND b.month > a.month - INTERVAL 12 MONTH
GROUP BY a.boro_nm, a.month, a.n
"""


def borough_month_over_month_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per borough and report month: the count, the previous calendar month's, and the change."""
    series = change_from_previous_month(_borough_months(spark, data_dir), ["boro_nm"])
    return series.select("boro_nm", "month", "n", "previous_n", "change")


BOROUGH_MONTH_OVER_MONTH_CHANGE_SQL = f"""
WITH m AS ({_BOROUGH_MONTHS_SQL})
SELECT a.boro_nm, a.month, a.n, coalesce(b.n, 0) AS previous_n, a.n - coalesce(b.n, 0) AS change
FROM m AS a LEFT JOIN m AS b ON a.boro_nm = b.boro_nm AND b.month = a.month - INTERVAL 1 MONTH
"""


def daily_count_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Borough report days whose count is more than 3 standard deviations above
    the borough's daily mean."""
    kept = C.core_complaints(spark, data_dir)
    daily = count_by(kept, F.upper("boro_nm").alias("boro_nm"), padded_date("rpt_dt").alias("day"))
    return high_days(daily, ["boro_nm"], ANOMALY_Z).select("boro_nm", "day", "n", "mean", "sd", "z")


DAILY_COUNT_ANOMALIES_SQL = f"""
WITH d AS (SELECT upper(boro_nm) AS boro_nm, CAST(strptime(rpt_dt, '%m/%d/%Y') AS DATE) AS day, count(*) AS n
           FROM ({C.CLEAN_CORE_COMPLAINTS_SQL}) AS kept GROUP BY 1, 2),
s AS (SELECT boro_nm, avg(n) AS mean, stddev_pop(n) AS sd FROM d GROUP BY 1)
SELECT d.boro_nm, d.day, d.n, s.mean, s.sd, (d.n - s.mean) / s.sd AS z
FROM d JOIN s USING (boro_nm) WHERE s.sd > 0 AND (d.n - s.mean) / s.sd > 3
"""


def _located_full(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fully cleaned complaints whose coordinates are decimals within range."""
    kept = C.full_complaints(spark, data_dir)
    return kept.where(decimal_in_range("latitude", 90) & decimal_in_range("longitude", 180))


def grid_cell_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 map cells of 0.01 degree holding the most fully cleaned complaints."""
    cells = _located_full(spark, data_dir).select(
        floor_scaled("latitude", 2).cast("int").alias("lat_cell"),
        floor_scaled("longitude", 2).cast("int").alias("lon_cell"),
    )
    counts = count_by(cells, "lat_cell", "lon_cell")
    top = top_k(counts, HOTSPOT_CELLS, [F.desc("n"), F.asc("lat_cell"), F.asc("lon_cell")])
    return top.select("rank", "lat_cell", "lon_cell", "n")


GRID_CELL_HOTSPOTS_SQL = f"""
WITH p AS (
  SELECT CAST(floor(CAST(latitude AS DECIMAL(38, 18)) * 100) AS INTEGER) AS lat_cell,
         CAST(floor(CAST(longitude AS DECIMAL(38, 18)) * 100) AS INTEGER) AS lon_cell
  FROM ({C.CLEAN_FULL_COMPLAINTS_SQL}) AS kept
  WHERE regexp_full_match(latitude, '[+-]?[0-9]+(\\.[0-9]+)?')
    AND regexp_full_match(longitude, '[+-]?[0-9]+(\\.[0-9]+)?')
    AND abs(CAST(latitude AS DECIMAL(38, 18))) <= 90 AND abs(CAST(longitude AS DECIMAL(38, 18))) <= 180),
c AS (SELECT lat_cell, lon_cell, count(*) AS n FROM p GROUP BY 1, 2)
SELECT CAST(row_number() OVER (ORDER BY n DESC, lat_cell, lon_cell) AS INTEGER) AS rank, lat_cell, lon_cell, n
FROM c ORDER BY rank LIMIT 20
"""


def complaint_hotspot_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten k-means clusters of fully cleaned complaint locations: centre and size."""
    points = _located_full(spark, data_dir).select(
        F.col("latitude").cast("double").alias("lat"), F.col("longitude").cast("double").alias("lon")
    )
    return kmeans_fixed_point(points, "lat", "lon", CLUSTERS)


def approx_distinct_complaint_numbers_by_borough(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per upper-cased borough: kept rows and an estimate of distinct complaint numbers."""
    kept = C.core_complaints(spark, data_dir)
    return approx_distinct_per_group(kept, [F.upper("boro_nm").alias("boro_nm")], "cmplnt_num")


def approx_report_lag_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile report delay per offence level."""
    kept = C.core_complaints(spark, data_dir).select(
        F.upper("law_cat_cd").alias("law_cat_cd"),
        F.datediff(padded_date("rpt_dt"), padded_date("cmplnt_fr_dt")).alias("lag"),
    )
    return approx_quantiles_per_group(kept, ["law_cat_cd"], "lag", {"p50": 0.5, "p90": 0.9, "p99": 0.99})


def approx_top_premises(spark: SparkSession, data_dir: str) -> DataFrame:
    """Premises types holding at least 1% of fully cleaned complaints, with counts."""
    kept = C.full_complaints(spark, data_dir).select(blank_to_null("premises_desc").alias("premises_desc"))
    return frequent_items(kept, "premises_desc", PREMISES_MIN_SHARE)


def stratified_sample_complaints(spark: SparkSession, data_dir: str) -> DataFrame:
    """A 1% Bernoulli sample of kept core complaints within each borough."""
    kept = C.core_complaints(spark, data_dir)
    return bernoulli_sample(kept, SAMPLE_FRACTION, SAMPLE_SEED, stratum=F.upper("boro_nm"))


def forecast_monthly_complaints_by_borough(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly kept complaints per borough forecast for the year after the last
    report year, from a linear trend times a month-of-year factor."""
    return seasonal_trend_forecast(_borough_months(spark, data_dir), ["boro_nm"])
