"""Exports and published results that are written, then read back.

Each query writes under a fresh folder of the session's shared checkpoint
location (see :func:`cityblotter.session.shared_dir`) and returns what a
downstream reader gets back from storage, so the result checks the whole
round trip rather than only the DataFrame before writing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cityblotter.plans import complaints as C
from cityblotter.plans import incidents as I
from cityblotter.schemas import CORE_COLUMNS, INCIDENT_COLUMNS
from cityblotter.session import path_join, shared_dir
from cityblotter.sources.csv import read_named_csv, read_positional_csv
from cityblotter.sources.sinks import write_csv, write_json_lines, write_table, write_text_column

# The six dashboard routes and the incident counts behind them, each a
# function of the header-free incident rows.
DASHBOARD_ROUTES = (
    ("homicides_by_year", I.homicides_by_year_of),
    ("incidents_by_type_year", I.incidents_by_type_year_of),
    ("arrests_by_year", I.arrests_by_year_of),
    ("incidents_by_type", I.incidents_by_type_of),
    ("incidents_by_location", I.incidents_by_location_of),
    ("incidents_by_type_location", I.incidents_by_type_location_of),
)
SOURCE_FOLDER = "incident_rows"
DASHBOARD_SCHEMA = T.StructType([
    T.StructField("primarytype", T.StringType()),
    T.StructField("year_t", T.StringType()),
    T.StructField("locationdescription", T.StringType()),
    T.StructField("n", T.LongType()),
])


def export_core_complaints_csv_to(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """Write kept core complaints as headerless quoted CSV parts; read them back."""
    write_csv(C.core_complaints(spark, data_dir), out_dir, header=False)
    return read_positional_csv(spark, out_dir, CORE_COLUMNS, header=False, multi_line=True)


def export_core_complaints_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned core complaints after a round trip through quoted CSV parts."""
    return export_core_complaints_csv_to(spark, data_dir, shared_dir(spark, "core-complaints-csv"))


def export_borough_text_lines_to(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """Write each kept complaint's borough as one text line; read the lines back."""
    write_text_column(C.core_complaints(spark, data_dir), "boro_nm", out_dir)
    return spark.read.text(out_dir)


def export_borough_text_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Boroughs of kept complaints as read back from a plain text folder."""
    return export_borough_text_lines_to(spark, data_dir, shared_dir(spark, "borough-lines"))


def publish_incident_queries_json_to(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """Write the six dashboard results as JSON Lines, one folder per route under
    ``out_dir``, and return their union as read back.

    The four columns that the counts need are stored once as Parquet under
    ``out_dir``, without header copies (finding these reads every column).  Storage credentials for ``out_dir``
    come from the deployment's Hadoop configuration, never from this code.
    """
    source = path_join(out_dir, SOURCE_FOLDER)
    write_table(I.incidents(spark, data_dir).select("primarytype", "year_t", "arrest", "locationdescription"), source)
    rows = spark.read.parquet(source)
    for route, query in DASHBOARD_ROUTES:
        write_json_lines(query(rows), path_join(out_dir, route))
    parts = [
        spark.read.schema(DASHBOARD_SCHEMA).json(path_join(out_dir, route))
        .select(F.lit(route).alias("route"), "primarytype", "year_t", "locationdescription", "n")
        for route, _ in DASHBOARD_ROUTES
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def publish_incident_queries_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """The six incident dashboard results, published as JSON Lines and read back."""
    return publish_incident_queries_json_to(spark, data_dir, shared_dir(spark, "incident-dashboard"))


PUBLISH_INCIDENT_QUERIES_JSON_SQL = f"""
SELECT 'homicides_by_year' AS route, NULL AS primarytype, year_t, NULL AS locationdescription, n
FROM ({I.HOMICIDES_BY_YEAR_SQL}) AS q
UNION ALL
SELECT 'incidents_by_type_year', primarytype, year_t, NULL, n FROM ({I.INCIDENTS_BY_TYPE_YEAR_SQL}) AS q
UNION ALL
SELECT 'arrests_by_year', NULL, year_t, NULL, n FROM ({I.ARRESTS_BY_YEAR_SQL}) AS q
UNION ALL
SELECT 'incidents_by_type', primarytype, NULL, NULL, n FROM ({I.INCIDENTS_BY_TYPE_SQL}) AS q
UNION ALL
SELECT 'incidents_by_location', NULL, NULL, locationdescription, n FROM ({I.INCIDENTS_BY_LOCATION_SQL}) AS q
UNION ALL
SELECT 'incidents_by_type_location', primarytype, NULL, locationdescription, n
FROM ({I.INCIDENTS_BY_TYPE_LOCATION_SQL}) AS q
"""


def load_named_incident_csv(spark: SparkSession, uri: str, multi_line: bool = True) -> DataFrame:
    """Incidents read from a headed CSV at ``uri``, as 21 text columns by name.

    Line breaks inside quoted fields come back unchanged.  For that, each file is
    read by one task, so large exports should come in parts.  ``multi_line=False``
    splits large files; their fields must then hold no line breaks.
    """
    return read_named_csv(spark, uri, INCIDENT_COLUMNS, multi_line)


# A round trip changes nothing: the CSV export reads back as the cleaned core
# table, and the text export as its borough column.
EXPORT_CORE_COMPLAINTS_CSV_SQL = C.CLEAN_CORE_COMPLAINTS_SQL
EXPORT_BOROUGH_TEXT_LINES_SQL = f"SELECT boro_nm AS value FROM ({C.CLEAN_CORE_COMPLAINTS_SQL}) AS kept"
