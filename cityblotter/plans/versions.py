"""Complaints over time and in better shape: their versions across exports,
repaired spelling, and typed columns for analysis."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cityblotter.functions.calendar import padded_date
from cityblotter.functions.rules import all_pass, core_rules
from cityblotter.functions.text import blank_to_null, is_blank, matches
from cityblotter.operators.cleaning import failed_rules
from cityblotter.operators.counting import count_by, top_k_per_group
from cityblotter.plans import complaints as C
from cityblotter.schemas import CORE_COLUMNS
from cityblotter.session import shared_dir
from cityblotter.sources.tables import read_complaint_exports, read_complaints

DETAILS = CORE_COLUMNS[1:]


def complaint_change_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """The periods between exports in which a complaint's details stayed the same.

    One row per period, numbered from 1; the last one has no ``valid_to``.  NULL
    and '' are the same blank.  All steps share one shuffle by complaint number.
    """
    rows = read_complaint_exports(spark, data_dir).where(~is_blank("cmplnt_num")).select(
        "cmplnt_num", "export_id", "exported_on", *[blank_to_null(c).alias(c) for c in DETAILS]
    )
    exports = Window.partitionBy("cmplnt_num").orderBy("export_id")
    details = F.struct(*DETAILS)
    changed = ~F.lag(details).over(exports).eqNullSafe(details)
    rows = rows.withColumn("changed", changed.cast("int"))
    rows = rows.withColumn("version", F.sum("changed").over(exports).cast("int"))
    periods = rows.groupBy("cmplnt_num", "version", *DETAILS).agg(
        F.min("exported_on").alias("valid_from"), F.count("*").alias("exports")
    )
    following = F.lead("valid_from").over(Window.partitionBy("cmplnt_num").orderBy("version"))
    return periods.select("cmplnt_num", "version", "valid_from", following.alias("valid_to"), "exports", *DETAILS)


COMPLAINT_CHANGE_HISTORY_SQL = """
WITH e AS (
  SELECT cmplnt_num, export_id, exported_on, nullif(cmplnt_fr_dt, '') AS cmplnt_fr_dt,
         nullif(cmplnt_fr_tm, '') AS cmplnt_fr_tm, nullif(rpt_dt, '') AS rpt_dt, nullif(ky_cd, '') AS ky_cd,
         nullif(crm_atpt_cptd_cd, '') AS crm_atpt_cptd_cd, nullif(law_cat_cd, '') AS law_cat_cd,
         nullif(boro_nm, '') AS boro_nm
  FROM complaint_exports WHERE cmplnt_num <> ''),
d AS (SELECT *, concat_ws('|', coalesce(cmplnt_fr_dt, '~'), coalesce(cmplnt_fr_tm, '~'), coalesce(rpt_dt, '~'),
                          coalesce(ky_cd, '~'), coalesce(crm_atpt_cptd_cd, '~'), coalesce(law_cat_cd, '~'),
                          coalesce(boro_nm, '~')) AS details FROM e),
m AS (SELECT *, lag(details) OVER (PARTITION BY cmplnt_num ORDER BY export_id) IS DISTINCT FROM details AS changed FROM d),
v AS (SELECT *, (sum(changed::INTEGER) OVER (PARTITION BY cmplnt_num ORDER BY export_id))::INTEGER AS version FROM m),
p AS (SELECT cmplnt_num, version, arg_min(exported_on, export_id) AS valid_from, count(*) AS exports, cmplnt_fr_dt,
             cmplnt_fr_tm, rpt_dt, ky_cd, crm_atpt_cptd_cd, law_cat_cd, boro_nm FROM v GROUP BY ALL)
SELECT cmplnt_num, version, valid_from, lead(valid_from) OVER (PARTITION BY cmplnt_num ORDER BY version) AS valid_to,
       exports, cmplnt_fr_dt, cmplnt_fr_tm, rpt_dt, ky_cd, crm_atpt_cptd_cd, law_cat_cd, boro_nm
FROM p
"""


def respelled_date(c: Column) -> Column:
    """``M/D/YYYY`` and ``YYYY-MM-DD`` rewritten as ``MM/DD/YYYY``; other text as it is."""
    parts = F.split(c, "/")
    slashed = F.concat_ws("/", F.lpad(parts[0], 2, "0"), F.lpad(parts[1], 2, "0"), parts[2])
    return (
        F.when(matches(c, r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}\z"), slashed)
        .when(matches(c, r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"),
              F.concat_ws("/", F.substring(c, 6, 2), F.substring(c, 9, 2), F.substring(c, 1, 4)))
        .otherwise(c)
    )


def precinct_boroughs(complaints: DataFrame) -> DataFrame:
    """Each precinct's most frequent borough among complaints that pass the core rules."""
    kept = complaints.where(all_pass(core_rules()) & ~is_blank("precinct_cd"))
    counts = count_by(kept, "precinct_cd", F.upper("boro_nm").alias("precinct_borough"))
    main = top_k_per_group(counts, ["precinct_cd"], [F.desc("n"), F.asc("precinct_borough")], 1)
    return main.select("precinct_cd", "precinct_borough")


def repaired_complaints(complaints: DataFrame) -> DataFrame:
    """Rejected complaints after repair: core columns, ``repaired_columns``, ``failed_rules``.

    Spaces around a value go, dates are rewritten as ``MM/DD/YYYY``, and a borough
    that still fails is replaced by its precinct's.  ``failed_rules`` is empty for
    rows that now pass.
    """
    rules = core_rules()
    rejected = complaints.where(~all_pass(rules)).select(
        "precinct_cd", F.struct(*CORE_COLUMNS).alias("given"), *[F.trim(c).alias(c) for c in CORE_COLUMNS]
    )
    rejected = rejected.withColumns({c: respelled_date(F.col(c)) for c in ("cmplnt_fr_dt", "rpt_dt")})
    known = rejected.join(precinct_boroughs(complaints), "precinct_cd", "left")
    borough = F.when(rules["boro_nm"].passes("boro_nm"), F.col("boro_nm")).otherwise(F.coalesce("precinct_borough", "boro_nm"))
    repaired = known.withColumn("boro_nm", borough)
    changed = [F.when(~F.col(c).eqNullSafe(F.col("given")[c]), F.lit(c)) for c in CORE_COLUMNS]
    return repaired.select(
        *CORE_COLUMNS, F.array_compact(F.array(*changed)).alias("repaired_columns"), failed_rules(rules).alias("failed_rules")
    )


def repair_rejected_complaints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Complaints won back from those the core rules reject, and what was repaired.

    The table written has two parts: ``accepted=true`` is returned, and
    ``accepted=false`` is the quarantine, with the rules that still fail.
    """
    columns = read_complaints(spark, data_dir).select(*CORE_COLUMNS, "precinct_cd")
    rows = repaired_complaints(columns).withColumn("accepted", F.size("failed_rules") == 0)
    table = shared_dir(spark, "repaired-complaints")
    rows.write.partitionBy("accepted").parquet(table)
    stored = spark.read.schema(rows.schema).parquet(table)
    return stored.where("accepted").select(*CORE_COLUMNS, "repaired_columns")


REPAIR_REJECTED_COMPLAINTS_SQL = f"""
WITH kept AS (
  SELECT precinct_cd, upper(boro_nm) AS borough FROM complaints_raw
  WHERE precinct_cd <> '' AND (cmplnt_num, cmplnt_fr_dt, cmplnt_fr_tm, rpt_dt, ky_cd, crm_atpt_cptd_cd, law_cat_cd, boro_nm)
        IN ({C.CLEAN_CORE_COMPLAINTS_SQL})),
main AS (SELECT precinct_cd, borough FROM kept GROUP BY precinct_cd, borough
         QUALIFY row_number() OVER (PARTITION BY precinct_cd ORDER BY count(*) DESC, borough) = 1),
kept_row AS (SELECT DISTINCT * FROM ({C.CLEAN_CORE_COMPLAINTS_SQL})),
rejected AS (
  SELECT c.* FROM complaints_raw AS c ANTI JOIN kept_row AS k
  USING (cmplnt_num, cmplnt_fr_dt, cmplnt_fr_tm, rpt_dt, ky_cd, crm_atpt_cptd_cd, law_cat_cd, boro_nm)),
spelled AS (
  SELECT precinct_cd, struct_pack(a := cmplnt_num, b := cmplnt_fr_dt, c := cmplnt_fr_tm, d := rpt_dt, e := ky_cd,
                                  f := crm_atpt_cptd_cd, g := law_cat_cd, h := boro_nm) AS given,
         trim(cmplnt_num, ' ') AS cmplnt_num,
         regexp_replace(regexp_replace(regexp_replace(trim(cmplnt_fr_dt, ' '), '^([0-9]{{4}})-([0-9]{{2}})-([0-9]{{2}})$', '\\2/\\3/\\1'),
           '^([0-9]/[0-9]{{1,2}}/[0-9]{{4}})$', '0\\1'), '^([0-9]{{2}})/([0-9]/[0-9]{{4}})$', '\\1/0\\2') AS cmplnt_fr_dt,
         trim(cmplnt_fr_tm, ' ') AS cmplnt_fr_tm,
         regexp_replace(regexp_replace(regexp_replace(trim(rpt_dt, ' '), '^([0-9]{{4}})-([0-9]{{2}})-([0-9]{{2}})$', '\\2/\\3/\\1'),
           '^([0-9]/[0-9]{{1,2}}/[0-9]{{4}})$', '0\\1'), '^([0-9]{{2}})/([0-9]/[0-9]{{4}})$', '\\1/0\\2') AS rpt_dt,
         trim(ky_cd, ' ') AS ky_cd, trim(crm_atpt_cptd_cd, ' ') AS crm_atpt_cptd_cd, trim(law_cat_cd, ' ') AS law_cat_cd,
         trim(boro_nm, ' ') AS boro_nm
  FROM rejected),
complaints_repaired AS (
  SELECT s.* REPLACE (CASE WHEN upper(boro_nm) IN ('BRONX', 'BROOKLYN', 'MANHATTAN', 'QUEENS', 'STATEN ISLAND') THEN boro_nm
                           ELSE coalesce(borough, boro_nm) END AS boro_nm)
  FROM spelled AS s LEFT JOIN main USING (precinct_cd))
SELECT cmplnt_num, cmplnt_fr_dt, cmplnt_fr_tm, rpt_dt, ky_cd, crm_atpt_cptd_cd, law_cat_cd, boro_nm,
       list_filter([
         CASE WHEN cmplnt_num IS DISTINCT FROM given.a THEN 'cmplnt_num' END,
         CASE WHEN cmplnt_fr_dt IS DISTINCT FROM given.b THEN 'cmplnt_fr_dt' END,
         CASE WHEN cmplnt_fr_tm IS DISTINCT FROM given.c THEN 'cmplnt_fr_tm' END,
         CASE WHEN rpt_dt IS DISTINCT FROM given.d THEN 'rpt_dt' END,
         CASE WHEN ky_cd IS DISTINCT FROM given.e THEN 'ky_cd' END,
         CASE WHEN crm_atpt_cptd_cd IS DISTINCT FROM given.f THEN 'crm_atpt_cptd_cd' END,
         CASE WHEN law_cat_cd IS DISTINCT FROM given.g THEN 'law_cat_cd' END,
         CASE WHEN boro_nm IS DISTINCT FROM given.h THEN 'boro_nm' END], lambda x: x IS NOT NULL) AS repaired_columns
FROM complaints_repaired
WHERE {C.CLEAN_CORE_COMPLAINTS_SQL.split("WHERE", 1)[1]}
"""


def _stamp(date: str, clock: str) -> Column:
    return F.concat_ws(" ", padded_date(date).cast("string"), F.col(clock)).try_cast("timestamp_ntz")


def _integer(c: str) -> Column:
    return F.when(matches(c, r"^-?[0-9]{1,18}\z"), F.col(c).try_cast("bigint"))


def typed_complaints(complaints: DataFrame) -> DataFrame:
    """Strictly cleaned complaints with numbers, dates and local times in place of text."""
    texts = {c: blank_to_null(c).alias(c) for c in complaints.columns}
    return complaints.select(
        F.col("cmplnt_num").cast("bigint"),
        _stamp("cmplnt_fr_dt", "cmplnt_fr_tm").alias("occurred_from"),
        F.when(~is_blank("cmplnt_to_dt"), _stamp("cmplnt_to_dt", "cmplnt_to_tm")).alias("occurred_to"),
        padded_date("rpt_dt").alias("rpt_dt"),
        F.year(padded_date("rpt_dt")).alias("rpt_year"),
        F.col("ky_cd").cast("int"),
        texts["ofns_desc"],
        F.col("pd_cd").cast("int"),
        *[texts[c] for c in ("pd_desc", "crm_atpt_cptd_cd", "law_cat_cd", "juris_desc", "boro_nm")],
        _integer("precinct_cd").alias("precinct_cd"),
        *[texts[c] for c in ("loc_of_occur", "premises_desc", "parks_nm", "hadevelopt")],
        _integer("x_coord").alias("x_coord"),
        _integer("y_coord").alias("y_coord"),
        F.col("latitude").cast("double"),
        F.col("longitude").cast("double"),
    )


def store_typed_complaints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write strictly cleaned complaints as a typed table, one folder per report year, and read it.

    Rows are rebalanced by year before the write, which gives every year files of
    even size, however many tasks read the export.
    """
    typed = typed_complaints(C.full_complaints(spark, data_dir, strict=True))
    table = shared_dir(spark, "typed-complaints")
    typed.hint("rebalance", "rpt_year").write.partitionBy("rpt_year").parquet(table)
    return spark.read.schema(typed.schema).parquet(table).select(*typed.columns)


STORE_TYPED_COMPLAINTS_SQL = f"""
SELECT cmplnt_num::BIGINT AS cmplnt_num, strptime(cmplnt_fr_dt || ' ' || cmplnt_fr_tm, '%m/%d/%Y %H:%M:%S') AS occurred_from,
       CASE WHEN cmplnt_to_dt <> '' THEN strptime(cmplnt_to_dt || ' ' || cmplnt_to_tm, '%m/%d/%Y %H:%M:%S') END AS occurred_to,
       strptime(rpt_dt, '%m/%d/%Y')::DATE AS rpt_dt, year(strptime(rpt_dt, '%m/%d/%Y'))::INTEGER AS rpt_year,
       ky_cd::INTEGER AS ky_cd, nullif(ofns_desc, '') AS ofns_desc, pd_cd::INTEGER AS pd_cd, nullif(pd_desc, '') AS pd_desc,
       crm_atpt_cptd_cd, law_cat_cd, nullif(juris_desc, '') AS juris_desc, boro_nm,
       CASE WHEN regexp_full_match(precinct_cd, '-?[0-9]{{1,18}}') THEN TRY_CAST(precinct_cd AS BIGINT) END AS precinct_cd,
       loc_of_occur, nullif(premises_desc, '') AS premises_desc, nullif(parks_nm, '') AS parks_nm,
       nullif(hadevelopt, '') AS hadevelopt,
       CASE WHEN regexp_full_match(x_coord, '-?[0-9]{{1,18}}') THEN TRY_CAST(x_coord AS BIGINT) END AS x_coord,
       CASE WHEN regexp_full_match(y_coord, '-?[0-9]{{1,18}}') THEN TRY_CAST(y_coord AS BIGINT) END AS y_coord,
       latitude::DOUBLE AS latitude, longitude::DOUBLE AS longitude
FROM ({C.STRICT_CLEAN_FULL_COMPLAINTS_SQL}) AS kept
"""
