"""Reading the stored tables.

Record tables are addressed by position: whatever the stored column names, the
i-th column becomes the i-th name of the layout in :mod:`cityblotter.schemas`.
Missing trailing columns read as NULL and extra ones are ignored, so a short
or long export still loads.  Parquet keeps column pruning and filter pushdown,
because the renaming is a plain projection.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cityblotter.schemas import (
    COMPLAINT_COLUMNS,
    COMPLAINT_EXPORT_SCHEMA,
    INCIDENT_COLUMNS,
    SERVICE_REQUEST_COLUMNS,
)
from cityblotter.session import path_join, tune_for_rule_plans

COMPLAINTS = "complaints_raw"
SERVICE_REQUESTS = "service_requests_raw"
INCIDENTS = "incidents"
COMPLAINT_EXPORTS = "complaint_exports"
POPULATION = "population"
OFFENSE_NAMES = "offense_names"


def table_path(data_dir: str, name: str) -> str:
    return path_join(data_dir, f"{name}.parquet")


def by_position(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Rename columns by position to ``columns``; pad with NULL text columns."""
    present = df.columns
    out = []
    for i, name in enumerate(columns):
        if i < len(present):
            out.append(F.col(f"`{present[i]}`").cast("string").alias(name))
        else:
            out.append(F.lit(None).cast("string").alias(name))
    return df.select(*out)


def read_positional_table(spark: SparkSession, path: str, columns: Sequence[str]) -> DataFrame:
    tune_for_rule_plans(spark)
    return by_position(spark.read.parquet(path), columns)


def read_complaints(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw complaint export: 24 text columns by position, nothing dropped."""
    return read_positional_table(spark, table_path(data_dir, COMPLAINTS), COMPLAINT_COLUMNS)


def read_service_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw service request export: 26 text columns by position."""
    return read_positional_table(spark, table_path(data_dir, SERVICE_REQUESTS), SERVICE_REQUEST_COLUMNS)


def read_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The incident export, whose columns are named by its header."""
    tune_for_rule_plans(spark)
    df = spark.read.parquet(table_path(data_dir, INCIDENTS))
    lower = {c.lower(): c for c in df.columns}
    return df.select(*[
        (F.col(f"`{lower[c]}`").cast("string") if c in lower else F.lit(None).cast("string")).alias(c)
        for c in INCIDENT_COLUMNS
    ])


def read_complaint_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Versions of complaints from weekly exports: export number and day, core columns as text."""
    tune_for_rule_plans(spark)
    return spark.read.parquet(table_path(data_dir, COMPLAINT_EXPORTS)).select(
        *[F.col(f.name).cast(f.dataType) for f in COMPLAINT_EXPORT_SCHEMA]
    )


def read_population(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, POPULATION)).select(
        F.col("boro_nm").cast("string"), F.col("population").cast("bigint")
    )


def read_offense_names(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, OFFENSE_NAMES)).select(
        F.col("ky_cd").cast("string"), F.col("description").cast("string")
    )
