"""Police complaint queries: cleaning, profiling and counts.

Every count reads the raw export, drops header copies, applies the core (or
full) gates and aggregates.  Catalyst prunes the scan to the columns a query
touches and fuses the gates into the scan stage, so each query is one pass over
the export followed by a small shuffle of partial counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cityblotter.functions.calendar import (
    clock_24h_hour,
    day_token,
    month_token,
    padded_date,
    weekday_of,
)
from cityblotter.functions.rules import core_rules
from cityblotter.functions.text import blank_to_null, is_blank
from cityblotter.operators import cleaning
from cityblotter.operators.counting import count_by, order_by_keys
from cityblotter.sources.headers import drop_header_copies
from cityblotter.sources.tables import read_complaints


# ------------------------------------------------------------------ inputs

def raw_complaints(spark: SparkSession, data_dir: str) -> DataFrame:
    """The complaint export, 24 text columns, header copies removed."""
    return drop_header_copies(read_complaints(spark, data_dir))


def core_complaints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows the core cleaner keeps (eight columns, repeats kept).

    Header copies need no test of their own: they fail the complaint-number gate.
    """
    return cleaning.clean_core_complaints(read_complaints(spark, data_dir))


def full_complaints(spark: SparkSession, data_dir: str, strict: bool = False) -> DataFrame:
    """Rows the full cleaner keeps (24 columns, repeats kept).

    Header copies fail the complaint-number gate.
    """
    return cleaning.clean_full_complaints(read_complaints(spark, data_dir), strict)


# ---------------------------------------------------------------- cleaning

CLEAN_CORE_COMPLAINTS_SQL = """
SELECT cmplnt_num, cmplnt_fr_dt, cmplnt_fr_tm, rpt_dt, ky_cd, crm_atpt_cptd_cd, law_cat_cd, boro_nm
FROM complaints_raw
WHERE regexp_full_match(cmplnt_num, '[0-9]{9}')
  AND TRY_CAST(cmplnt_num AS BIGINT) BETWEEN 100000001 AND 999999998
  AND regexp_full_match(cmplnt_fr_dt, '[0-9]{2}/[0-9]{2}/[0-9]{4}')
  AND year(try_strptime(cmplnt_fr_dt, '%m/%d/%Y')) BETWEEN 2006 AND 2015
  AND cmplnt_fr_tm <> ''
  AND regexp_full_match(rpt_dt, '[0-9]{2}/[0-9]{2}/[0-9]{4}')
  AND year(try_strptime(rpt_dt, '%m/%d/%Y')) BETWEEN 2006 AND 2015
  AND regexp_full_match(ky_cd, '[0-9]{3}')
  AND TRY_CAST(ky_cd AS BIGINT) BETWEEN 101 AND 899
  AND upper(crm_atpt_cptd_cd) IN ('ATTEMPTED', 'COMPLETED')
  AND upper(law_cat_cd) IN ('FELONY', 'MISDEMEANOR', 'VIOLATION')
  AND upper(boro_nm) IN ('BRONX', 'BROOKLYN', 'MANHATTAN', 'QUEENS', 'STATEN ISLAND')
"""

# The full cleaner's 16 gates: the core gates with codes up to 998, plus the
# end date (blank allowed), end time, second code, occurrence position,
# plane coordinates and the historical latitude and longitude checks.
CLEAN_FULL_COMPLAINTS_SQL = """
SELECT *
FROM complaints_raw
WHERE regexp_full_match(cmplnt_num, '[0-9]{9}')
  AND TRY_CAST(cmplnt_num AS BIGINT) BETWEEN 100000001 AND 999999998
  AND regexp_full_match(cmplnt_fr_dt, '[0-9]{2}/[0-9]{2}/[0-9]{4}')
  AND year(try_strptime(cmplnt_fr_dt, '%m/%d/%Y')) BETWEEN 2006 AND 2015
  AND cmplnt_fr_tm <> ''
  AND (coalesce(cmplnt_to_dt, '') = ''
       OR (regexp_full_match(cmplnt_to_dt, '[0-9]{2}/[0-9]{2}/[0-9]{4}')
           AND coalesce(year(try_strptime(cmplnt_to_dt, '%m/%d/%Y')) BETWEEN 2006 AND 2015, false)))
  AND cmplnt_to_tm <> ''
  AND regexp_full_match(rpt_dt, '[0-9]{2}/[0-9]{2}/[0-9]{4}')
  AND year(try_strptime(rpt_dt, '%m/%d/%Y')) BETWEEN 2006 AND 2015
  AND regexp_full_match(ky_cd, '[0-9]{3}')
  AND TRY_CAST(ky_cd AS BIGINT) BETWEEN 101 AND 998
  AND regexp_full_match(pd_cd, '[0-9]{3}')
  AND TRY_CAST(pd_cd AS BIGINT) BETWEEN 101 AND 998
  AND upper(crm_atpt_cptd_cd) IN ('ATTEMPTED', 'COMPLETED')
  AND upper(law_cat_cd) IN ('FELONY', 'MISDEMEANOR', 'VIOLATION')
  AND upper(boro_nm) IN ('BRONX', 'BROOKLYN', 'MANHATTAN', 'QUEENS', 'STATEN ISLAND')
  AND upper(loc_of_occur) IN ('INSIDE', 'OUTSIDE', 'FRONT OF', 'REAR OF', 'OPPOSITE OF')
  AND x_coord <> '' AND y_coord <> ''
  AND latitude <> ''
  AND NOT coalesce(regexp_full_match(latitude, '[0-9]+') AND TRY_CAST(latitude AS DOUBLE) < 90, false)
  AND longitude <> ''
  AND NOT coalesce(regexp_full_match(longitude, '[0-9]+') AND TRY_CAST(longitude AS DOUBLE) < 180, false)
"""

STRICT_CLEAN_FULL_COMPLAINTS_SQL = """
SELECT *
FROM complaints_raw
WHERE regexp_full_match(cmplnt_num, '[0-9]{9}')
  AND TRY_CAST(cmplnt_num AS BIGINT) BETWEEN 100000001 AND 999999998
  AND regexp_full_match(cmplnt_fr_dt, '[0-9]{2}/[0-9]{2}/[0-9]{4}')
  AND year(try_strptime(cmplnt_fr_dt, '%m/%d/%Y')) BETWEEN 2006 AND 2015
  AND regexp_full_match(cmplnt_fr_tm, '([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]')
  AND (coalesce(cmplnt_to_dt, '') = ''
       OR (regexp_full_match(cmplnt_to_dt, '[0-9]{2}/[0-9]{2}/[0-9]{4}')
           AND coalesce(year(try_strptime(cmplnt_to_dt, '%m/%d/%Y')) BETWEEN 2006 AND 2015, false)))
  AND regexp_full_match(cmplnt_to_tm, '([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]')
  AND regexp_full_match(rpt_dt, '[0-9]{2}/[0-9]{2}/[0-9]{4}')
  AND year(try_strptime(rpt_dt, '%m/%d/%Y')) BETWEEN 2006 AND 2015
  AND regexp_full_match(ky_cd, '[0-9]{3}')
  AND TRY_CAST(ky_cd AS BIGINT) BETWEEN 101 AND 998
  AND regexp_full_match(pd_cd, '[0-9]{3}')
  AND TRY_CAST(pd_cd AS BIGINT) BETWEEN 101 AND 998
  AND upper(crm_atpt_cptd_cd) IN ('ATTEMPTED', 'COMPLETED')
  AND upper(law_cat_cd) IN ('FELONY', 'MISDEMEANOR', 'VIOLATION')
  AND upper(boro_nm) IN ('BRONX', 'BROOKLYN', 'MANHATTAN', 'QUEENS', 'STATEN ISLAND')
  AND upper(loc_of_occur) IN ('INSIDE', 'OUTSIDE', 'FRONT OF', 'REAR OF', 'OPPOSITE OF')
  AND x_coord <> '' AND y_coord <> ''
  AND regexp_full_match(latitude, '[+-]?[0-9]+(\\.[0-9]+)?')
  AND abs(TRY_CAST(latitude AS DECIMAL(38, 18))) < 90
  AND regexp_full_match(longitude, '[+-]?[0-9]+(\\.[0-9]+)?')
  AND abs(TRY_CAST(longitude AS DECIMAL(38, 18))) < 180
"""


def clean_core_complaints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Complaints whose eight core fields pass; those fields exactly as given."""
    return core_complaints(spark, data_dir)


def clean_full_complaints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Complaints whose 16 gated fields pass; all 24 fields unchanged."""
    return full_complaints(spark, data_dir)


def strict_clean_full_complaints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full cleaning with real clock times and coordinates inside +-90 / +-180."""
    return full_complaints(spark, data_dir, strict=True)


def annotate_core_complaints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every raw row's eight core values with 19 type and validity tags."""
    return cleaning.annotate_core_complaints(read_complaints(spark, data_dir))


def annotate_full_complaints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every raw row's 24 values with 45 type and validity tags."""
    return cleaning.annotate_full_complaints(read_complaints(spark, data_dir))


def quarantine_rejected_complaints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every raw row the core gates reject, with the failing column names."""
    return cleaning.quarantine_core_complaints(read_complaints(spark, data_dir))


def complaint_validity_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per (core column, validity label) over the whole raw export."""
    return cleaning.validity_summary(read_complaints(spark, data_dir), core_rules())


def fill_missing_complaint_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fully cleaned complaints with blank end date, park and development labelled."""
    return cleaning.fill_missing_complaint_values(full_complaints(spark, data_dir))


FILL_MISSING_COMPLAINT_VALUES_SQL = f"""
SELECT cmplnt_num, cmplnt_fr_dt, cmplnt_fr_tm,
       CASE WHEN coalesce(cmplnt_to_dt, '') = '' THEN 'not defined' ELSE cmplnt_to_dt END AS cmplnt_to_dt,
       cmplnt_to_tm, rpt_dt, ky_cd, ofns_desc, pd_cd, pd_desc, crm_atpt_cptd_cd, law_cat_cd,
       juris_desc, boro_nm, precinct_cd, loc_of_occur, premises_desc,
       CASE WHEN coalesce(parks_nm, '') = '' THEN 'Not a park' ELSE parks_nm END AS parks_nm,
       CASE WHEN coalesce(hadevelopt, '') = '' THEN 'Not a hadevelopt' ELSE hadevelopt END AS hadevelopt,
       x_coord, y_coord, latitude, longitude, lat_lon
FROM ({CLEAN_FULL_COMPLAINTS_SQL}) AS kept
"""

DROP_COMPLAINT_HEADER_COPIES_SQL = """
SELECT * FROM complaints_raw
WHERE NOT (cmplnt_num IS NOT DISTINCT FROM 'CMPLNT_NUM'
  AND cmplnt_fr_dt IS NOT DISTINCT FROM 'CMPLNT_FR_DT'
  AND cmplnt_fr_tm IS NOT DISTINCT FROM 'CMPLNT_FR_TM'
  AND cmplnt_to_dt IS NOT DISTINCT FROM 'CMPLNT_TO_DT'
  AND cmplnt_to_tm IS NOT DISTINCT FROM 'CMPLNT_TO_TM'
  AND rpt_dt IS NOT DISTINCT FROM 'RPT_DT'
  AND ky_cd IS NOT DISTINCT FROM 'KY_CD'
  AND ofns_desc IS NOT DISTINCT FROM 'OFNS_DESC'
  AND pd_cd IS NOT DISTINCT FROM 'PD_CD'
  AND pd_desc IS NOT DISTINCT FROM 'PD_DESC'
  AND crm_atpt_cptd_cd IS NOT DISTINCT FROM 'CRM_ATPT_CPTD_CD'
  AND law_cat_cd IS NOT DISTINCT FROM 'LAW_CAT_CD'
  AND juris_desc IS NOT DISTINCT FROM 'JURIS_DESC'
  AND boro_nm IS NOT DISTINCT FROM 'BORO_NM'
  AND precinct_cd IS NOT DISTINCT FROM 'PRECINCT_CD'
  AND loc_of_occur IS NOT DISTINCT FROM 'LOC_OF_OCCUR'
  AND premises_desc IS NOT DISTINCT FROM 'PREMISES_DESC'
  AND parks_nm IS NOT DISTINCT FROM 'PARKS_NM'
  AND hadevelopt IS NOT DISTINCT FROM 'HADEVELOPT'
  AND x_coord IS NOT DISTINCT FROM 'X_COORD'
  AND y_coord IS NOT DISTINCT FROM 'Y_COORD'
  AND latitude IS NOT DISTINCT FROM 'LATITUDE'
  AND longitude IS NOT DISTINCT FROM 'LONGITUDE'
  AND lat_lon IS NOT DISTINCT FROM 'LAT_LON')
"""


def drop_complaint_header_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw export without header copies; every data row kept."""
    return raw_complaints(spark, data_dir)


# ------------------------------------------------------------------ counts

def complaints_by_day_of_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Kept complaints per report day-of-month text ('01'..'31'), all months pooled."""
    kept = core_complaints(spark, data_dir)
    return order_by_keys(count_by(kept, day_token("rpt_dt").alias("day")), "day")


COMPLAINTS_BY_DAY_OF_MONTH_SQL = f"""
SELECT split_part(rpt_dt, '/', 2) AS day, count(*) AS n
FROM ({CLEAN_CORE_COMPLAINTS_SQL}) AS kept GROUP BY 1 ORDER BY 1
"""


def complaints_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Kept complaints per report month text ('01'..'12'), years pooled."""
    kept = core_complaints(spark, data_dir)
    return order_by_keys(count_by(kept, month_token("rpt_dt").alias("month")), "month")


COMPLAINTS_BY_MONTH_SQL = f"""
SELECT split_part(rpt_dt, '/', 1) AS month, count(*) AS n
FROM ({CLEAN_CORE_COMPLAINTS_SQL}) AS kept GROUP BY 1 ORDER BY 1
"""


def complaints_by_weekday(spark: SparkSession, data_dir: str) -> DataFrame:
    """Kept complaints per weekday of the report date, Monday 0 .. Sunday 6."""
    kept = core_complaints(spark, data_dir)
    return order_by_keys(
        count_by(kept, weekday_of(padded_date("rpt_dt")).cast("int").alias("weekday")), "weekday"
    )


COMPLAINTS_BY_WEEKDAY_SQL = f"""
SELECT CAST(isodow(strptime(rpt_dt, '%m/%d/%Y')) - 1 AS INTEGER) AS weekday, count(*) AS n
FROM ({CLEAN_CORE_COMPLAINTS_SQL}) AS kept GROUP BY 1 ORDER BY 1
"""


def complaints_by_law_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Kept complaints per offence level text as written."""
    return order_by_keys(count_by(core_complaints(spark, data_dir), "law_cat_cd"), "law_cat_cd")


COMPLAINTS_BY_LAW_CATEGORY_SQL = f"""
SELECT law_cat_cd, count(*) AS n
FROM ({CLEAN_CORE_COMPLAINTS_SQL}) AS kept GROUP BY 1 ORDER BY 1
"""


def complaints_by_law_borough(spark: SparkSession, data_dir: str) -> DataFrame:
    """Kept complaints per (offence level, borough) text pair, sorted by both."""
    kept = core_complaints(spark, data_dir)
    return order_by_keys(count_by(kept, "law_cat_cd", "boro_nm"), "law_cat_cd", "boro_nm")


COMPLAINTS_BY_LAW_BOROUGH_SQL = f"""
SELECT law_cat_cd, boro_nm, count(*) AS n
FROM ({CLEAN_CORE_COMPLAINTS_SQL}) AS kept GROUP BY 1, 2 ORDER BY 1, 2
"""


def complaints_by_key_code(spark: SparkSession, data_dir: str) -> DataFrame:
    """Kept complaints per three-digit offence code."""
    return order_by_keys(count_by(core_complaints(spark, data_dir), "ky_cd"), "ky_cd")


COMPLAINTS_BY_KEY_CODE_SQL = f"""
SELECT ky_cd, count(*) AS n
FROM ({CLEAN_CORE_COMPLAINTS_SQL}) AS kept GROUP BY 1 ORDER BY 1
"""


def complaints_by_key_code_borough(spark: SparkSession, data_dir: str) -> DataFrame:
    """Kept complaints per (offence code, borough text)."""
    kept = core_complaints(spark, data_dir)
    return order_by_keys(count_by(kept, "ky_cd", "boro_nm"), "ky_cd", "boro_nm")


COMPLAINTS_BY_KEY_CODE_BOROUGH_SQL = f"""
SELECT ky_cd, boro_nm, count(*) AS n
FROM ({CLEAN_CORE_COMPLAINTS_SQL}) AS kept GROUP BY 1, 2 ORDER BY 1, 2
"""


def complaints_by_borough(spark: SparkSession, data_dir: str) -> DataFrame:
    """Kept complaints per borough text as written."""
    return order_by_keys(count_by(core_complaints(spark, data_dir), "boro_nm"), "boro_nm")


COMPLAINTS_BY_BOROUGH_SQL = f"""
SELECT boro_nm, count(*) AS n
FROM ({CLEAN_CORE_COMPLAINTS_SQL}) AS kept GROUP BY 1 ORDER BY 1
"""


def complaints_by_year_law_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Kept complaints per report year and upper-cased offence level."""
    kept = core_complaints(spark, data_dir)
    return count_by(
        kept,
        F.year(padded_date("rpt_dt")).alias("year"),
        F.upper("law_cat_cd").alias("law_category"),
    )


COMPLAINTS_BY_YEAR_LAW_CATEGORY_SQL = f"""
SELECT CAST(year(strptime(rpt_dt, '%m/%d/%Y')) AS INTEGER) AS year, upper(law_cat_cd) AS law_category,
       count(*) AS n
FROM ({CLEAN_CORE_COMPLAINTS_SQL}) AS kept GROUP BY 1, 2
"""


def complaints_by_year_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Kept complaints per calendar (year, month) of the report date."""
    kept = core_complaints(spark, data_dir).select(padded_date("rpt_dt").alias("d"))
    return count_by(kept, F.year("d").alias("year"), F.month("d").alias("month"))


COMPLAINTS_BY_YEAR_MONTH_SQL = f"""
SELECT CAST(year(strptime(rpt_dt, '%m/%d/%Y')) AS INTEGER) AS year,
       CAST(month(strptime(rpt_dt, '%m/%d/%Y')) AS INTEGER) AS month, count(*) AS n
FROM ({CLEAN_CORE_COMPLAINTS_SQL}) AS kept GROUP BY 1, 2
"""


def complaints_by_weekday_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Kept complaints per (weekday, hour) of occurrence; unreal clock times left out."""
    kept = core_complaints(spark, data_dir).select(
        weekday_of(padded_date("cmplnt_fr_dt")).cast("int").alias("weekday"),
        clock_24h_hour("cmplnt_fr_tm").alias("hour"),
    )
    return count_by(kept.where(F.col("hour").isNotNull()), "weekday", "hour")


COMPLAINTS_BY_WEEKDAY_HOUR_SQL = f"""
SELECT CAST(isodow(strptime(cmplnt_fr_dt, '%m/%d/%Y')) - 1 AS INTEGER) AS weekday,
       CAST(substr(cmplnt_fr_tm, 1, 2) AS INTEGER) AS hour, count(*) AS n
FROM ({CLEAN_CORE_COMPLAINTS_SQL}) AS kept
WHERE regexp_full_match(cmplnt_fr_tm, '([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]')
GROUP BY 1, 2
"""


def report_lag_by_law_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days from occurrence to report per upper-cased offence level."""
    kept = core_complaints(spark, data_dir).select(
        F.upper("law_cat_cd").alias("law_cat_cd"),
        F.datediff(padded_date("rpt_dt"), padded_date("cmplnt_fr_dt")).alias("lag"),
    )
    return kept.groupBy("law_cat_cd").agg(
        F.count(F.lit(1)).alias("n"),
        F.avg("lag").alias("mean_lag_days"),
        F.max("lag").cast("int").alias("max_lag_days"),
        F.avg(F.when(F.col("lag") > 30, 1.0).otherwise(0.0)).alias("late_share"),
    )


REPORT_LAG_BY_LAW_CATEGORY_SQL = f"""
SELECT upper(law_cat_cd) AS law_cat_cd, count(*) AS n,
       avg(date_diff('day', strptime(cmplnt_fr_dt, '%m/%d/%Y'), strptime(rpt_dt, '%m/%d/%Y'))) AS mean_lag_days,
       CAST(max(date_diff('day', strptime(cmplnt_fr_dt, '%m/%d/%Y'), strptime(rpt_dt, '%m/%d/%Y'))) AS INTEGER)
         AS max_lag_days,
       avg(CASE WHEN date_diff('day', strptime(cmplnt_fr_dt, '%m/%d/%Y'), strptime(rpt_dt, '%m/%d/%Y')) > 30
                THEN 1.0 ELSE 0.0 END) AS late_share
FROM ({CLEAN_CORE_COMPLAINTS_SQL}) AS kept GROUP BY 1
"""


def attempted_share_by_key_code(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per offence code: kept rows, attempted ones and their share."""
    kept = core_complaints(spark, data_dir)
    attempted = F.upper("crm_atpt_cptd_cd") == F.lit("ATTEMPTED")
    return kept.groupBy("ky_cd").agg(
        F.count(F.lit(1)).alias("n"),
        F.count(F.when(attempted, 1)).alias("attempted"),
    ).withColumn("attempted_share", F.col("attempted") / F.col("n"))


ATTEMPTED_SHARE_BY_KEY_CODE_SQL = f"""
SELECT ky_cd, count(*) AS n,
       count(*) FILTER (WHERE upper(crm_atpt_cptd_cd) = 'ATTEMPTED') AS attempted,
       (count(*) FILTER (WHERE upper(crm_atpt_cptd_cd) = 'ATTEMPTED'))::DOUBLE / count(*) AS attempted_share
FROM ({CLEAN_CORE_COMPLAINTS_SQL}) AS kept GROUP BY 1
"""


def complaints_by_precinct_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fully cleaned complaints per precinct text (blank as NULL) and report year."""
    kept = full_complaints(spark, data_dir)
    return count_by(
        kept,
        blank_to_null("precinct_cd").alias("precinct_cd"),
        F.year(padded_date("rpt_dt")).alias("year"),
    )


COMPLAINTS_BY_PRECINCT_YEAR_SQL = f"""
SELECT nullif(precinct_cd, '') AS precinct_cd,
       CAST(year(strptime(rpt_dt, '%m/%d/%Y')) AS INTEGER) AS year, count(*) AS n
FROM ({CLEAN_FULL_COMPLAINTS_SQL}) AS kept GROUP BY 1, 2
"""


def complaints_by_premises(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fully cleaned complaints per premises text, most frequent first."""
    kept = full_complaints(spark, data_dir)
    counts = count_by(kept, blank_to_null("premises_desc").alias("premises_desc"))
    return counts.orderBy(F.desc("n"), F.asc_nulls_first("premises_desc"))


COMPLAINTS_BY_PREMISES_SQL = f"""
SELECT nullif(premises_desc, '') AS premises_desc, count(*) AS n
FROM ({CLEAN_FULL_COMPLAINTS_SQL}) AS kept GROUP BY 1 ORDER BY n DESC, premises_desc NULLS FIRST
"""


def park_and_housing_complaints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fully cleaned complaints per named park and per named housing development.

    Both place kinds come out of one scan: each row emits up to two
    ``(kind, name)`` pairs, which a single aggregate counts.
    """
    kept = full_complaints(spark, data_dir)
    places = F.explode(F.array(
        F.struct(F.lit("park").alias("place_kind"), F.col("parks_nm").alias("place_name")),
        F.struct(F.lit("housing").alias("place_kind"), F.col("hadevelopt").alias("place_name")),
    )).alias("p")
    pairs = kept.select(places).select("p.place_kind", "p.place_name")
    return count_by(pairs.where(~is_blank("place_name")), "place_kind", "place_name")


PARK_AND_HOUSING_COMPLAINTS_SQL = f"""
WITH kept AS ({CLEAN_FULL_COMPLAINTS_SQL})
SELECT 'park' AS place_kind, parks_nm AS place_name, count(*) AS n
FROM kept WHERE coalesce(parks_nm, '') <> '' GROUP BY 2
UNION ALL
SELECT 'housing' AS place_kind, hadevelopt AS place_name, count(*) AS n
FROM kept WHERE coalesce(hadevelopt, '') <> '' GROUP BY 2
"""


# Per-row outcome of each core rule on non-blank text, shared by the
# annotation, quarantine and summary checks below.
_CORE_RULE_FLAGS_SQL = """
SELECT *,
  coalesce(regexp_full_match(cmplnt_num, '[0-9]{9}')
           AND TRY_CAST(cmplnt_num AS BIGINT) BETWEEN 100000001 AND 999999998, false) AS ok_cmplnt_num,
  coalesce(regexp_full_match(cmplnt_fr_dt, '[0-9]{2}/[0-9]{2}/[0-9]{4}')
           AND year(try_strptime(cmplnt_fr_dt, '%m/%d/%Y')) BETWEEN 2006 AND 2015, false) AS ok_cmplnt_fr_dt,
  coalesce(cmplnt_fr_tm <> '', false) AS ok_cmplnt_fr_tm,
  coalesce(regexp_full_match(rpt_dt, '[0-9]{2}/[0-9]{2}/[0-9]{4}')
           AND year(try_strptime(rpt_dt, '%m/%d/%Y')) BETWEEN 2006 AND 2015, false) AS ok_rpt_dt,
  coalesce(regexp_full_match(ky_cd, '[0-9]{3}') AND TRY_CAST(ky_cd AS BIGINT) BETWEEN 101 AND 899, false)
    AS ok_ky_cd,
  coalesce(upper(crm_atpt_cptd_cd) IN ('ATTEMPTED', 'COMPLETED'), false) AS ok_crm_atpt_cptd_cd,
  coalesce(upper(law_cat_cd) IN ('FELONY', 'MISDEMEANOR', 'VIOLATION'), false) AS ok_law_cat_cd,
  coalesce(upper(boro_nm) IN ('BRONX', 'BROOKLYN', 'MANHATTAN', 'QUEENS', 'STATEN ISLAND'), false) AS ok_boro_nm
FROM complaints_raw
"""

ANNOTATE_CORE_COMPLAINTS_SQL = f"""
SELECT
  cmplnt_num, 'STRING' AS cmplnt_num_base_type,
  CASE WHEN ok_cmplnt_num THEN 'VALID' ELSE 'INVALID' END AS cmplnt_num_validity,
  cmplnt_fr_dt,
  CASE WHEN coalesce(regexp_full_match(cmplnt_fr_dt, '[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}}'), false)
            AND split_part(cmplnt_fr_dt, '/', 1) <> '0' AND split_part(cmplnt_fr_dt, '/', 2) <> '0'
       THEN 'Complaint Date' ELSE 'Other' END AS cmplnt_fr_dt_semantic_type,
  CASE WHEN coalesce(cmplnt_fr_dt, '') = '' THEN 'NULL' WHEN ok_cmplnt_fr_dt THEN 'VALID' ELSE 'INVALID' END
    AS cmplnt_fr_dt_validity,
  cmplnt_fr_tm,
  CASE WHEN coalesce(cmplnt_fr_tm, '') = '' THEN 'NULL' ELSE 'VALID' END AS cmplnt_fr_tm_validity,
  rpt_dt,
  CASE WHEN coalesce(regexp_full_match(rpt_dt, '[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}}'), false)
       THEN 'Date' ELSE 'STRING' END AS rpt_dt_base_type,
  CASE WHEN coalesce(regexp_full_match(rpt_dt, '[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}}'), false)
            AND split_part(rpt_dt, '/', 1) <> '0' AND split_part(rpt_dt, '/', 2) <> '0'
       THEN 'Complaint Date' ELSE 'Other' END AS rpt_dt_semantic_type,
  CASE WHEN coalesce(rpt_dt, '') = '' THEN 'NULL' WHEN ok_rpt_dt THEN 'VALID' ELSE 'INVALID' END AS rpt_dt_validity,
  ky_cd,
  CASE WHEN coalesce(regexp_full_match(ky_cd, '\\s*[+-]?[0-9]+\\s*'), false) THEN 'INT' ELSE 'STRING' END
    AS ky_cd_base_type,
  CASE WHEN coalesce(regexp_full_match(ky_cd, '[0-9]{{3}}'), false) THEN 'Offense Key Code' ELSE 'Other' END
    AS ky_cd_semantic_type,
  CASE WHEN coalesce(ky_cd, '') = '' THEN 'NULL' WHEN ok_ky_cd THEN 'VALID' ELSE 'INVALID' END AS ky_cd_validity,
  crm_atpt_cptd_cd,
  CASE WHEN coalesce(length(crm_atpt_cptd_cd), 0) BETWEEN 1 AND 9 THEN 'Crime Status' ELSE 'Other' END
    AS crm_atpt_cptd_cd_semantic_type,
  CASE WHEN coalesce(crm_atpt_cptd_cd, '') = '' THEN 'NULL' WHEN ok_crm_atpt_cptd_cd THEN 'VALID' ELSE 'INVALID' END
    AS crm_atpt_cptd_cd_validity,
  law_cat_cd, 'STRING' AS law_cat_cd_base_type,
  CASE WHEN coalesce(length(law_cat_cd), 0) BETWEEN 6 AND 11 THEN 'Crime Type' ELSE 'Other' END
    AS law_cat_cd_semantic_type,
  CASE WHEN coalesce(law_cat_cd, '') = '' THEN 'NULL' WHEN ok_law_cat_cd THEN 'VALID' ELSE 'INVALID' END
    AS law_cat_cd_validity,
  boro_nm, 'STRING' AS boro_nm_base_type,
  CASE WHEN coalesce(length(boro_nm), 0) BETWEEN 5 AND 13 THEN 'Borough name' ELSE 'Other' END
    AS boro_nm_semantic_type,
  CASE WHEN coalesce(boro_nm, '') = '' THEN 'NULL' WHEN ok_boro_nm THEN 'VALID' ELSE 'INVALID' END
    AS boro_nm_validity
FROM ({_CORE_RULE_FLAGS_SQL}) AS f
"""

QUARANTINE_REJECTED_COMPLAINTS_SQL = f"""
WITH f AS ({_CORE_RULE_FLAGS_SQL}),
q AS (
  SELECT cmplnt_num, cmplnt_fr_dt, cmplnt_fr_tm, cmplnt_to_dt, cmplnt_to_tm, rpt_dt, ky_cd, ofns_desc, pd_cd,
         pd_desc, crm_atpt_cptd_cd, law_cat_cd, juris_desc, boro_nm, precinct_cd, loc_of_occur, premises_desc,
         parks_nm, hadevelopt, x_coord, y_coord, latitude, longitude, lat_lon,
         list_filter([
           CASE WHEN NOT ok_cmplnt_num THEN 'cmplnt_num' END,
           CASE WHEN NOT ok_cmplnt_fr_dt THEN 'cmplnt_fr_dt' END,
           CASE WHEN NOT ok_cmplnt_fr_tm THEN 'cmplnt_fr_tm' END,
           CASE WHEN NOT ok_rpt_dt THEN 'rpt_dt' END,
           CASE WHEN NOT ok_ky_cd THEN 'ky_cd' END,
           CASE WHEN NOT ok_crm_atpt_cptd_cd THEN 'crm_atpt_cptd_cd' END,
           CASE WHEN NOT ok_law_cat_cd THEN 'law_cat_cd' END,
           CASE WHEN NOT ok_boro_nm THEN 'boro_nm' END], lambda x: x IS NOT NULL) AS failed_rules
  FROM f)
SELECT * FROM q WHERE len(failed_rules) > 0
"""

COMPLAINT_VALIDITY_SUMMARY_SQL = f"""
WITH a AS ({ANNOTATE_CORE_COMPLAINTS_SQL})
SELECT 'cmplnt_num' AS column_name, cmplnt_num_validity AS validity, count(*) AS n FROM a GROUP BY 2
UNION ALL SELECT 'cmplnt_fr_dt', cmplnt_fr_dt_validity, count(*) FROM a GROUP BY 2
UNION ALL SELECT 'cmplnt_fr_tm', cmplnt_fr_tm_validity, count(*) FROM a GROUP BY 2
UNION ALL SELECT 'rpt_dt', rpt_dt_validity, count(*) FROM a GROUP BY 2
UNION ALL SELECT 'ky_cd', ky_cd_validity, count(*) FROM a GROUP BY 2
UNION ALL SELECT 'crm_atpt_cptd_cd', crm_atpt_cptd_cd_validity, count(*) FROM a GROUP BY 2
UNION ALL SELECT 'law_cat_cd', law_cat_cd_validity, count(*) FROM a GROUP BY 2
UNION ALL SELECT 'boro_nm', boro_nm_validity, count(*) FROM a GROUP BY 2
"""
