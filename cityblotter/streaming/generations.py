"""Tables that a stream replaces as a whole with every micro-batch.

Each micro-batch writes the table anew into a folder of its own and then adds one
line to the table's log.  Readers follow the log to the newest batch, so they
never see half a table.  A batch that is replayed after a failure writes another
folder with the same rows.  Nothing is overwritten or deleted; folders of older
batches can be removed by hand.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cityblotter.session import path_join

LOG_SCHEMA = "batch_id bigint, folder string"


def publish(rows: DataFrame, table_dir: str, batch_id: int, partition_by: Sequence[str] = ()) -> None:
    """Make ``rows`` the whole table as of micro-batch ``batch_id``."""
    folder = f"batch-{batch_id}-{uuid.uuid4().hex[:12]}"
    rows.write.partitionBy(*partition_by).parquet(path_join(table_dir, folder))
    entry = rows.sparkSession.createDataFrame([(batch_id, folder)], LOG_SCHEMA)
    entry.coalesce(1).write.mode("append").parquet(path_join(table_dir, "log"))


def newest(spark: SparkSession, table_dir: str, schema: StructType, before: int | None = None) -> DataFrame:
    """The table as of the newest micro-batch, or the newest one earlier than ``before``."""
    log = spark.read.schema(LOG_SCHEMA).parquet(path_join(table_dir, "log"))
    if before is not None:
        log = log.where(F.col("batch_id") < before)
    last = log.orderBy(F.desc("batch_id"), "folder").first()
    if last is None:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path_join(table_dir, last["folder"]))
