"""A table of every complaint's latest version, kept up to date as exports arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import BooleanType, StructType

from cityblotter.functions.rules import all_pass, core_rules
from cityblotter.schemas import COMPLAINT_EXPORT_SCHEMA, CORE_COLUMNS
from cityblotter.session import tune_for_rule_plans
from cityblotter.streaming.generations import newest, publish

VERSION_COLUMNS = ("export_id", *CORE_COLUMNS)
TABLE_SCHEMA = StructType([COMPLAINT_EXPORT_SCHEMA[c] for c in VERSION_COLUMNS]).add("accepted", BooleanType())


def latest_versions(versions: DataFrame) -> DataFrame:
    """Each complaint number's row with the largest ``export_id``."""
    row = F.max_by(F.struct(*VERSION_COLUMNS), "export_id").alias("row")
    return versions.groupBy("cmplnt_num").agg(row).select("row.*")


def start_current_complaints(
    spark: SparkSession, source_dir: str, table_dir: str, checkpoint_dir: str, max_files_per_trigger: int | None = None
) -> StreamingQuery:
    """Merge arriving complaint versions into the current table, then stop.

    Versions may arrive in any order.  Versions that fail the core rules stay in the
    table's ``accepted=false`` part, so that an older valid one can't come back.
    Each micro-batch costs one shuffle of the table, which suits weekly exports.
    """
    tune_for_rule_plans(spark)
    reader = spark.readStream.schema(COMPLAINT_EXPORT_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))

    def merge(batch: DataFrame, batch_id: int) -> None:
        versions = batch.select(*VERSION_COLUMNS)
        if batch_id > 0:
            known = newest(batch.sparkSession, table_dir, TABLE_SCHEMA, before=batch_id)
            versions = versions.unionByName(known.select(*VERSION_COLUMNS))
        current = latest_versions(versions).withColumn("accepted", all_pass(core_rules()))
        publish(current, table_dir, batch_id, ["accepted"])

    writer = reader.parquet(source_dir).writeStream.option("checkpointLocation", checkpoint_dir)
    return writer.foreachBatch(merge).trigger(availableNow=True).start()


def current_complaints(spark: SparkSession, table_dir: str) -> DataFrame:
    """Complaints whose latest version passes the core rules."""
    return newest(spark, table_dir, TABLE_SCHEMA).where("accepted").select(*VERSION_COLUMNS)


def quarantined_complaints(spark: SparkSession, table_dir: str) -> DataFrame:
    """Complaints whose latest version fails the core rules."""
    return newest(spark, table_dir, TABLE_SCHEMA).where("not accepted").select(*VERSION_COLUMNS)
