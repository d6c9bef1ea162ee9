"""Chart tables over cleaned complaints: top offences, per-capita rates, grids
and label/value feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cityblotter.functions.calendar import day_token, month_token
from cityblotter.functions.rules import BOROUGHS, LAW_CATEGORIES
from cityblotter.operators.counting import count_by, order_by_keys, share, top_k, top_k_per_group
from cityblotter.operators.reports import attach_lookup, domain_grid, rounded_ratio, unpadded, weekday_name
from cityblotter.plans import complaints as C
from cityblotter.plans import service_requests as S
from cityblotter.sources.tables import read_offense_names, read_population

TOP_OFFENSES = 10
TOP_CODES_PER_BOROUGH = 3


def report_top_offenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten most frequent offence codes with their descriptions."""
    counts = count_by(C.core_complaints(spark, data_dir), "ky_cd")
    top = top_k(counts, TOP_OFFENSES, [F.desc("n"), F.asc("ky_cd")])
    named = attach_lookup(top, read_offense_names(spark, data_dir), "ky_cd")
    return named.select("rank", "ky_cd", "description", "n").orderBy("rank")


REPORT_TOP_OFFENSES_SQL = f"""
WITH c AS (SELECT ky_cd, count(*) AS n FROM ({C.CLEAN_CORE_COMPLAINTS_SQL}) AS kept GROUP BY 1),
r AS (SELECT *, CAST(row_number() OVER (ORDER BY n DESC, ky_cd) AS INTEGER) AS rank FROM c)
SELECT r.rank, r.ky_cd, o.description, r.n
FROM r LEFT JOIN offense_names AS o ON o.ky_cd = r.ky_cd
WHERE r.rank <= 10 ORDER BY r.rank
"""


def report_per_capita(spark: SparkSession, data_dir: str) -> DataFrame:
    """Offences per upper-cased borough against its population, both ways round."""
    counts = count_by(C.core_complaints(spark, data_dir), F.upper("boro_nm").alias("boro_nm"), name="offences")
    # Kept boroughs are upper-cased members of a five-name domain, so the
    # counts side has at most five rows.
    joined = attach_lookup(counts, read_population(spark, data_dir), "boro_nm")
    # Both ratios are undefined without a positive population.
    known = F.col("population") > 0
    return joined.select(
        "boro_nm",
        "offences",
        "population",
        F.when(known, rounded_ratio(F.col("offences"), F.col("population"), 9)).alias("offences_per_resident"),
        F.when(known, rounded_ratio(F.col("population"), F.col("offences"), 2)).alias("residents_per_offence"),
    )


REPORT_PER_CAPITA_SQL = f"""
WITH c AS (SELECT upper(boro_nm) AS boro_nm, count(*) AS offences
           FROM ({C.CLEAN_CORE_COMPLAINTS_SQL}) AS kept GROUP BY 1)
SELECT c.boro_nm, c.offences, p.population,
       CAST(round(CAST(c.offences AS DECIMAL(38, 18)) / nullif(p.population, 0), 9) AS DOUBLE)
         AS offences_per_resident,
       CASE WHEN p.population > 0
            THEN CAST(round(CAST(p.population AS DECIMAL(38, 18)) / nullif(c.offences, 0), 2) AS DOUBLE) END
         AS residents_per_offence
FROM c LEFT JOIN population AS p ON p.boro_nm = c.boro_nm
"""


def report_weekday_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekday counts of report dates labelled Monday..Sunday."""
    counts = C.complaints_by_weekday(spark, data_dir)
    return order_by_keys(
        counts.select("weekday", weekday_name(F.col("weekday")).alias("weekday_name"), "n"), "weekday"
    )


REPORT_WEEKDAY_NAMES_SQL = f"""
SELECT weekday,
       ['Monday', 'Tuesday', 'Wednesday', 'Thursday', 'Friday', 'Saturday', 'Sunday'][weekday + 1]
         AS weekday_name, n
FROM ({C.COMPLAINTS_BY_WEEKDAY_SQL}) AS w ORDER BY weekday
"""


def report_borough_law_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """All 15 borough x offence level cells; a cell without rows has NULL n."""
    kept = C.core_complaints(spark, data_dir)
    counts = count_by(kept, F.upper("boro_nm").alias("boro_nm"), F.upper("law_cat_cd").alias("law_cat_cd"))
    grid = domain_grid(spark, [("boro_nm", BOROUGHS), ("law_cat_cd", LAW_CATEGORIES)])
    # Kept rows have upper-cased boroughs and levels inside their fixed domains,
    # so the counts have at most 15 rows and are broadcast to the grid.
    return grid.join(F.broadcast(counts), on=["boro_nm", "law_cat_cd"], how="left").select(
        "boro_nm", "law_cat_cd", "n"
    )


REPORT_BOROUGH_LAW_GRID_SQL = f"""
WITH c AS (SELECT upper(boro_nm) AS boro_nm, upper(law_cat_cd) AS law_cat_cd, count(*) AS n
           FROM ({C.CLEAN_CORE_COMPLAINTS_SQL}) AS kept GROUP BY 1, 2),
g AS (SELECT * FROM (VALUES ('BRONX'), ('BROOKLYN'), ('MANHATTAN'), ('QUEENS'), ('STATEN ISLAND')) AS b(boro_nm),
                    (VALUES ('FELONY'), ('MISDEMEANOR'), ('VIOLATION')) AS l(law_cat_cd))
SELECT g.boro_nm, g.law_cat_cd, c.n FROM g LEFT JOIN c USING (boro_nm, law_cat_cd)
"""


def chart_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Day, month, level and borough counts as one ``(series, label, value)`` table.

    One scan feeds all four series: each kept row emits one ``(series, label)``
    pair per series and a single partial aggregate counts them, instead of four
    separate scans and shuffles.
    """
    kept = C.core_complaints(spark, data_dir)
    pairs = F.explode(F.array(
        F.struct(F.lit("day").alias("series"), unpadded(day_token("rpt_dt")).alias("label")),
        F.struct(F.lit("month").alias("series"), unpadded(month_token("rpt_dt")).alias("label")),
        F.struct(F.lit("law_category").alias("series"), F.col("law_cat_cd").alias("label")),
        F.struct(F.lit("borough").alias("series"), F.col("boro_nm").alias("label")),
    )).alias("p")
    return count_by(kept.select(pairs).select("p.series", "p.label"), "series", "label", name="value")


CHART_FEEDS_SQL = f"""
SELECT 'day' AS series, CAST(CAST(day AS INTEGER) AS VARCHAR) AS label, n AS value
FROM ({C.COMPLAINTS_BY_DAY_OF_MONTH_SQL}) AS d
UNION ALL
SELECT 'month', CAST(CAST(month AS INTEGER) AS VARCHAR), n FROM ({C.COMPLAINTS_BY_MONTH_SQL}) AS m
UNION ALL
SELECT 'law_category', law_cat_cd, n FROM ({C.COMPLAINTS_BY_LAW_CATEGORY_SQL}) AS l
UNION ALL
SELECT 'borough', boro_nm, n FROM ({C.COMPLAINTS_BY_BOROUGH_SQL}) AS b
"""


def chart_feed_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each feed value with its series maximum and its share of that maximum."""
    feeds = chart_feeds(spark, data_dir)
    # A series has at most 31 rows, so a window per series is tiny.
    w = Window.partitionBy("series")
    return feeds.withColumn("max_value", F.max("value").over(w)).withColumn(
        "share", share(F.col("value"), F.col("max_value"))
    )


CHART_FEED_SHARES_SQL = f"""
SELECT series, label, value, max(value) OVER (PARTITION BY series) AS max_value,
       value::DOUBLE / max(value) OVER (PARTITION BY series) AS share
FROM ({CHART_FEEDS_SQL}) AS f
"""


def top_offense_codes_per_borough(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three most frequent offence codes in each upper-cased borough."""
    kept = C.core_complaints(spark, data_dir)
    counts = count_by(kept, F.upper("boro_nm").alias("boro_nm"), "ky_cd")
    top = top_k_per_group(counts, ["boro_nm"], [F.desc("n"), F.asc("ky_cd")], TOP_CODES_PER_BOROUGH)
    # At most three rows for each borough of a five-name domain.
    named = attach_lookup(top, read_offense_names(spark, data_dir), "ky_cd")
    return named.select("boro_nm", "rank", "ky_cd", "description", "n")


TOP_OFFENSE_CODES_PER_BOROUGH_SQL = f"""
WITH c AS (SELECT upper(boro_nm) AS boro_nm, ky_cd, count(*) AS n
           FROM ({C.CLEAN_CORE_COMPLAINTS_SQL}) AS kept GROUP BY 1, 2),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY boro_nm ORDER BY n DESC, ky_cd) AS INTEGER) AS rank FROM c)
SELECT r.boro_nm, r.rank, r.ky_cd, o.description, r.n
FROM r LEFT JOIN offense_names AS o ON o.ky_cd = r.ky_cd WHERE r.rank <= 3
"""


def law_category_share_by_borough(spark: SparkSession, data_dir: str) -> DataFrame:
    """Within each upper-cased borough, each upper-cased level's share of rows."""
    kept = C.core_complaints(spark, data_dir)
    counts = count_by(kept, F.upper("boro_nm").alias("boro_nm"), F.upper("law_cat_cd").alias("law_cat_cd"))
    w = Window.partitionBy("boro_nm")
    return counts.withColumn("borough_total", F.sum("n").over(w)).withColumn(
        "share", share(F.col("n"), F.col("borough_total"))
    )


LAW_CATEGORY_SHARE_BY_BOROUGH_SQL = f"""
WITH c AS (SELECT upper(boro_nm) AS boro_nm, upper(law_cat_cd) AS law_cat_cd, count(*) AS n
           FROM ({C.CLEAN_CORE_COMPLAINTS_SQL}) AS kept GROUP BY 1, 2)
SELECT boro_nm, law_cat_cd, n, sum(n) OVER (PARTITION BY boro_nm)::BIGINT AS borough_total,
       n::DOUBLE / sum(n) OVER (PARTITION BY boro_nm) AS share
FROM c
"""


def complaints_vs_requests_by_borough(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per borough: kept complaints, kept service requests and requests per complaint."""
    complaints = count_by(
        C.core_complaints(spark, data_dir), F.upper("boro_nm").alias("boro_nm"), name="complaints"
    )
    requests = count_by(
        S.kept_requests(spark, data_dir), F.upper("borough").alias("boro_nm"), name="requests"
    )
    grid = domain_grid(spark, [("boro_nm", BOROUGHS)])
    # Both count tables are keyed by an upper-cased borough inside the
    # five-name domain (the cleaners enforce it), so each has at most five rows.
    out = (
        grid.join(F.broadcast(complaints), on="boro_nm", how="left")
        .join(F.broadcast(requests), on="boro_nm", how="left")
        .select(
            "boro_nm",
            F.coalesce("complaints", F.lit(0)).cast("bigint").alias("complaints"),
            F.coalesce("requests", F.lit(0)).cast("bigint").alias("requests"),
        )
    )
    return out.withColumn("requests_per_complaint", share(F.col("requests"), F.col("complaints")))


COMPLAINTS_VS_REQUESTS_BY_BOROUGH_SQL = f"""
WITH c AS (SELECT upper(boro_nm) AS boro_nm, count(*) AS complaints
           FROM ({C.CLEAN_CORE_COMPLAINTS_SQL}) AS kept GROUP BY 1),
r AS (SELECT upper(borough) AS boro_nm, count(*) AS requests
      FROM ({S.CLEAN_SERVICE_REQUESTS_SQL}) AS kept GROUP BY 1),
g AS (SELECT * FROM (VALUES ('BRONX'), ('BROOKLYN'), ('MANHATTAN'), ('QUEENS'), ('STATEN ISLAND')) AS b(boro_nm))
SELECT g.boro_nm, coalesce(c.complaints, 0) AS complaints, coalesce(r.requests, 0) AS requests,
       CASE WHEN coalesce(c.complaints, 0) = 0 THEN NULL
            ELSE coalesce(r.requests, 0)::DOUBLE / c.complaints END AS requests_per_complaint
FROM g LEFT JOIN c USING (boro_nm) LEFT JOIN r USING (boro_nm)
"""


def unnamed_offense_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Kept offence codes with no description in the code lookup."""
    counts = count_by(C.core_complaints(spark, data_dir), "ky_cd")
    return counts.join(read_offense_names(spark, data_dir).select("ky_cd"), on="ky_cd", how="left_anti")


UNNAMED_OFFENSE_CODES_SQL = f"""
SELECT ky_cd, count(*) AS n FROM ({C.CLEAN_CORE_COMPLAINTS_SQL}) AS kept
WHERE ky_cd NOT IN (SELECT ky_cd FROM offense_names) GROUP BY 1
"""
