"""Further complaint summaries: code trends, reporting delay by premises, and
precinct-to-borough consistency as a data-quality check."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cityblotter.functions.calendar import padded_date
from cityblotter.functions.rules import housing_rule, park_rule
from cityblotter.functions.text import blank_to_null
from cityblotter.operators.counting import count_by, top_k_per_group
from cityblotter.plans import complaints as C

LATE_DAYS = 30


def complaints_by_key_code_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Kept core complaints per offence code and report year: the trend behind
    the top-ten offence chart."""
    kept = C.core_complaints(spark, data_dir)
    return count_by(kept, "ky_cd", F.year(padded_date("rpt_dt")).alias("year"))


COMPLAINTS_BY_KEY_CODE_YEAR_SQL = f"""
SELECT ky_cd, CAST(year(strptime(rpt_dt, '%m/%d/%Y')) AS INTEGER) AS year, count(*) AS n
FROM ({C.CLEAN_CORE_COMPLAINTS_SQL}) AS kept GROUP BY 1, 2
"""


def late_report_share_by_premises(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per premises type (blank as NULL) among fully cleaned complaints: rows,
    rows reported more than 30 days after occurrence, and their share."""
    kept = C.full_complaints(spark, data_dir).select(
        blank_to_null("premises_desc").alias("premises_desc"),
        (F.datediff(padded_date("rpt_dt"), padded_date("cmplnt_fr_dt")) > LATE_DAYS).alias("late"),
    )
    return kept.groupBy("premises_desc").agg(
        F.count(F.lit(1)).alias("n"),
        F.count(F.when(F.col("late"), 1)).alias("late"),
    ).withColumn("late_share", F.col("late") / F.col("n"))


LATE_REPORT_SHARE_BY_PREMISES_SQL = f"""
WITH k AS (
  SELECT nullif(premises_desc, '') AS premises_desc,
         date_diff('day', strptime(cmplnt_fr_dt, '%m/%d/%Y'), strptime(rpt_dt, '%m/%d/%Y')) > 30 AS late
  FROM ({C.CLEAN_FULL_COMPLAINTS_SQL}) AS kept)
SELECT premises_desc, count(*) AS n, count(*) FILTER (WHERE late) AS late,
       (count(*) FILTER (WHERE late))::DOUBLE / count(*) AS late_share
FROM k GROUP BY 1
"""


def precinct_borough_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Precincts whose fully cleaned complaints name more than one borough.

    A precinct lies in one borough, so a split points at mistyped precincts or
    boroughs.  Per such precinct: rows, distinct upper-cased boroughs, and the
    most frequent borough (ties by name) with its share.
    """
    kept = C.full_complaints(spark, data_dir).where(blank_to_null("precinct_cd").isNotNull())
    pairs = count_by(kept, "precinct_cd", F.upper("boro_nm").alias("boro_nm"))
    totals = pairs.groupBy("precinct_cd").agg(
        F.sum("n").cast("bigint").alias("n"), F.count(F.lit(1)).alias("boroughs")
    ).where(F.col("boroughs") > 1)
    main = top_k_per_group(pairs, ["precinct_cd"], [F.desc("n"), F.asc("boro_nm")], 1).select(
        "precinct_cd", F.col("boro_nm").alias("main_borough"), F.col("n").alias("main_n")
    )
    return totals.join(main, on="precinct_cd").select(
        "precinct_cd", "n", "boroughs", "main_borough", (F.col("main_n") / F.col("n")).alias("main_share")
    )


PRECINCT_BOROUGH_CONSISTENCY_SQL = f"""
WITH p AS (
  SELECT precinct_cd, upper(boro_nm) AS boro_nm, count(*) AS n
  FROM ({C.CLEAN_FULL_COMPLAINTS_SQL}) AS kept WHERE coalesce(precinct_cd, '') <> '' GROUP BY 1, 2),
t AS (SELECT precinct_cd, sum(n)::BIGINT AS n, count(*) AS boroughs FROM p GROUP BY 1 HAVING count(*) > 1),
m AS (SELECT precinct_cd, boro_nm, n,
             row_number() OVER (PARTITION BY precinct_cd ORDER BY n DESC, boro_nm) AS r FROM p)
SELECT t.precinct_cd, t.n, t.boroughs, m.boro_nm AS main_borough, m.n::DOUBLE / t.n AS main_share
FROM t JOIN m ON m.precinct_cd = t.precinct_cd AND m.r = 1
"""


def label_park_and_housing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each fully cleaned complaint names a park and a housing development."""
    kept = C.full_complaints(spark, data_dir)
    return kept.select(
        "cmplnt_num",
        "parks_nm",
        park_rule().label("parks_nm").alias("parks_nm_validity"),
        "hadevelopt",
        housing_rule().label("hadevelopt").alias("hadevelopt_validity"),
    )


LABEL_PARK_AND_HOUSING_SQL = f"""
SELECT cmplnt_num, parks_nm, CASE WHEN coalesce(parks_nm, '') = '' THEN 'Not a park' ELSE 'VALID' END AS parks_nm_validity,
       hadevelopt, CASE WHEN coalesce(hadevelopt, '') = '' THEN 'Not a hadevelopt' ELSE 'VALID' END AS hadevelopt_validity
FROM ({C.CLEAN_FULL_COMPLAINTS_SQL}) AS kept
"""


def offense_code_level_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Offence codes whose cleaned complaints carry several levels, with each level's share."""
    kept = C.core_complaints(spark, data_dir)
    counts = count_by(kept, "ky_cd", F.upper("law_cat_cd").alias("law_cat_cd"))
    code = Window.partitionBy("ky_cd")
    counts = counts.withColumns({"levels": F.count("*").over(code), "share": F.col("n") / F.sum("n").over(code)})
    return counts.where("levels > 1").select("ky_cd", "law_cat_cd", "n", "share")


OFFENSE_CODE_LEVEL_CONFLICTS_SQL = f"""
WITH counts AS (
  SELECT ky_cd, upper(law_cat_cd) AS law_cat_cd, count(*) AS n FROM ({C.CLEAN_CORE_COMPLAINTS_SQL}) AS kept GROUP BY ALL
)
SELECT ky_cd, law_cat_cd, n, n / sum(n) OVER (PARTITION BY ky_cd) AS share FROM counts
QUALIFY count(*) OVER (PARTITION BY ky_cd) > 1
"""
