"""Crime incident queries: the six dashboard counts and related summaries.

The incident export is read by its header names and is not cleaned: texts are
grouped exactly as written and NULL is a group of its own.  Only header copies
are removed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cityblotter.functions.calendar import stamp_12h_date
from cityblotter.functions.text import is_blank
from cityblotter.operators.counting import (
    count_by,
    count_by_excluding,
    order_by_count,
    order_by_keys,
    top_k_per_group,
)
from cityblotter.operators.duplicates import repeated_keys
from cityblotter.operators.sketches import approx_distinct_per_group
from cityblotter.schemas import INCIDENT_COLUMNS
from cityblotter.sources.headers import drop_header_copies, is_header_copy
from cityblotter.sources.tables import read_incidents

ARREST_TEXT = "True"
HOMICIDE_TEXT = "HOMICIDE"


def _header():
    """Header-copy test over every incident column."""
    return is_header_copy(INCIDENT_COLUMNS)


def incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incident rows by header name, header copies removed, repeats kept.

    Recognising a header copy needs every column, so a query on this frame
    reads the whole export.  The counts below avoid that with
    :func:`~cityblotter.operators.counting.count_by_excluding`; jobs that run
    several counts store the header-free rows once (see
    :func:`cityblotter.plans.exports.publish_incident_queries_json_to`) and run
    the ``*_of`` functions on the stored table.
    """
    return drop_header_copies(read_incidents(spark, data_dir))


_INCIDENT_COLUMN_LIST = (
    "id, casenumber, date_t, block, iucr, primarytype, description, locationdescription, arrest, domestic, "
    "beat, district, ward, communityarea, fbicode, xcoordinate, ycoordinate, year_t, updatedon, latitude, "
    "longitude"
)
INCIDENTS_SQL = f"""
SELECT * FROM incidents
WHERE NOT ({' AND '.join(f"{c} IS NOT DISTINCT FROM '{c.upper()}'" for c in _INCIDENT_COLUMN_LIST.split(', '))})
"""


def homicides_by_year_of(rows: DataFrame) -> DataFrame:
    """Incidents of type exactly 'HOMICIDE' per year text, NULL first."""
    homicides = rows.where(F.col("primarytype") == F.lit(HOMICIDE_TEXT))
    return order_by_keys(count_by(homicides, "year_t"), "year_t")


def homicides_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incidents of type exactly 'HOMICIDE' per year text, NULL first."""
    # The type equality rules out header copies, so Catalyst folds the header
    # test away and the scan reads only the type and year columns.
    return homicides_by_year_of(incidents(spark, data_dir))


HOMICIDES_BY_YEAR_SQL = f"""
SELECT year_t, count(*) AS n FROM ({INCIDENTS_SQL}) AS i
WHERE primarytype = 'HOMICIDE' GROUP BY 1 ORDER BY 1 NULLS FIRST
"""


def incidents_by_type_year_of(rows: DataFrame) -> DataFrame:
    """Incidents per (type, year) text pair, sorted by year then type."""
    return order_by_keys(count_by(rows, "primarytype", "year_t"), "year_t", "primarytype")


def incidents_by_type_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incidents per (type, year) text pair, sorted by year then type."""
    counts = count_by_excluding(read_incidents(spark, data_dir), ["primarytype", "year_t"], _header())
    return order_by_keys(counts, "year_t", "primarytype")


INCIDENTS_BY_TYPE_YEAR_SQL = f"""
SELECT primarytype, year_t, count(*) AS n FROM ({INCIDENTS_SQL}) AS i
GROUP BY 1, 2 ORDER BY year_t NULLS FIRST, primarytype NULLS FIRST
"""


def arrests_by_year_of(rows: DataFrame) -> DataFrame:
    """Incidents whose arrest is exactly 'True', per year text."""
    arrests = rows.where(F.col("arrest") == F.lit(ARREST_TEXT))
    return order_by_keys(count_by(arrests, "year_t"), "year_t")


def arrests_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incidents whose arrest is exactly 'True', per year text."""
    # As for homicides, the arrest equality folds the header test away.
    return arrests_by_year_of(incidents(spark, data_dir))


ARRESTS_BY_YEAR_SQL = f"""
SELECT year_t, count(*) AS n FROM ({INCIDENTS_SQL}) AS i
WHERE arrest = 'True' GROUP BY 1 ORDER BY 1 NULLS FIRST
"""


def incidents_by_type_of(rows: DataFrame) -> DataFrame:
    """Incidents per type text, rarest first."""
    return order_by_count(count_by(rows, "primarytype"), "primarytype")


def incidents_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incidents per type text, rarest first."""
    counts = count_by_excluding(read_incidents(spark, data_dir), ["primarytype"], _header())
    return order_by_count(counts, "primarytype")


INCIDENTS_BY_TYPE_SQL = f"""
SELECT primarytype, count(*) AS n FROM ({INCIDENTS_SQL}) AS i GROUP BY 1 ORDER BY n
"""


def incidents_by_location_of(rows: DataFrame) -> DataFrame:
    """Incidents per location description text, rarest first."""
    return order_by_count(count_by(rows, "locationdescription"), "locationdescription")


def incidents_by_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incidents per location description text, rarest first."""
    counts = count_by_excluding(read_incidents(spark, data_dir), ["locationdescription"], _header())
    return order_by_count(counts, "locationdescription")


INCIDENTS_BY_LOCATION_SQL = f"""
SELECT locationdescription, count(*) AS n FROM ({INCIDENTS_SQL}) AS i GROUP BY 1 ORDER BY n
"""


def incidents_by_type_location_of(rows: DataFrame) -> DataFrame:
    """Incidents per (type, location) text pair; no threshold, sorted by both keys."""
    return order_by_keys(
        count_by(rows, "primarytype", "locationdescription"), "primarytype", "locationdescription"
    )


def incidents_by_type_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incidents per (type, location) text pair; no threshold, sorted by both keys."""
    counts = count_by_excluding(
        read_incidents(spark, data_dir), ["primarytype", "locationdescription"], _header()
    )
    return order_by_keys(counts, "primarytype", "locationdescription")


INCIDENTS_BY_TYPE_LOCATION_SQL = f"""
SELECT primarytype, locationdescription, count(*) AS n FROM ({INCIDENTS_SQL}) AS i
GROUP BY 1, 2 ORDER BY 1 NULLS FIRST, 2 NULLS FIRST
"""


def arrest_rate_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per type text: incidents, arrests (exactly 'True') and their ratio."""
    # A header copy's arrest text is its column name, never 'True', so only the
    # row count needs the header copies taken out.
    arrests = F.count(F.when(F.col("arrest") == F.lit(ARREST_TEXT), 1)).alias("arrests")
    counts = count_by_excluding(read_incidents(spark, data_dir), ["primarytype"], _header(), extra=[arrests])
    return counts.withColumn("arrest_rate", F.col("arrests") / F.col("n"))


ARREST_RATE_BY_TYPE_SQL = f"""
SELECT primarytype, count(*) AS n, count(*) FILTER (WHERE arrest = 'True') AS arrests,
       (count(*) FILTER (WHERE arrest = 'True'))::DOUBLE / count(*) AS arrest_rate
FROM ({INCIDENTS_SQL}) AS i GROUP BY 1
"""


def incidents_by_year_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incidents per calendar (year, month) of a valid occurrence stamp."""
    dated = read_incidents(spark, data_dir).select(stamp_12h_date("date_t").alias("d"))
    return count_by(dated.where(F.col("d").isNotNull()), F.year("d").alias("year"), F.month("d").alias("month"))


INCIDENTS_BY_YEAR_MONTH_SQL = """
WITH t AS (
  SELECT CASE WHEN regexp_full_match(date_t,
                   '[0-9]{2}/[0-9]{2}/[0-9]{4} (0[1-9]|1[0-2]):[0-5][0-9]:[0-5][0-9] (AM|PM)')
              THEN try_strptime(date_t, '%m/%d/%Y %I:%M:%S %p') END AS ts
  FROM incidents)
SELECT CAST(year(ts) AS INTEGER) AS year, CAST(month(ts) AS INTEGER) AS month, count(*) AS n
FROM t WHERE ts IS NOT NULL GROUP BY 1, 2
"""


def top_locations_per_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three most frequent non-blank locations of each non-blank type."""
    rows = read_incidents(spark, data_dir).where(~is_blank("primarytype") & ~is_blank("locationdescription"))
    counts = count_by_excluding(rows, ["primarytype", "locationdescription"], _header())
    top = top_k_per_group(counts, ["primarytype"], [F.desc("n"), F.asc("locationdescription")], 3)
    return top.select("primarytype", "rank", "locationdescription", "n")


TOP_LOCATIONS_PER_TYPE_SQL = f"""
WITH c AS (
  SELECT primarytype, locationdescription, count(*) AS n FROM ({INCIDENTS_SQL}) AS i
  WHERE coalesce(primarytype, '') <> '' AND coalesce(locationdescription, '') <> ''
  GROUP BY 1, 2),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY primarytype
                                          ORDER BY n DESC, locationdescription) AS INTEGER) AS rank
      FROM c)
SELECT primarytype, rank, locationdescription, n FROM r WHERE rank <= 3
"""


def repeated_incident_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incident ids on two or more rows, with how many distinct versions they have."""
    return repeated_keys(incidents(spark, data_dir), "id")


REPEATED_INCIDENT_IDS_SQL = f"""
SELECT id, count(*) AS rows, count(DISTINCT r) AS versions
FROM ({INCIDENTS_SQL}) AS r GROUP BY id HAVING count(*) >= 2
"""


def approx_distinct_blocks_per_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per type text: incidents with a block, and an estimate of distinct blocks."""
    rows = incidents(spark, data_dir).where(~is_blank("block"))
    return approx_distinct_per_group(rows, ["primarytype"], "block", distinct_name="approx_blocks")
