"""Spark session and shared working folders.

Jobs that write intermediate or published files put them under the cluster's
shared checkpoint folder (``spark.checkpoint.dir``), never under a machine-local
temporary folder.  Only when that setting is absent *and* Spark runs in local
mode (tests, a laptop) does :func:`shared_dir` create a local folder and set
it, so the same code runs unchanged on a cluster.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
# Constraint inference re-derives every conjunct of a filter through each
# projection and aggregate above it.  The validity gates are conjunctions of
# many disjunctions, and on such plans this optimizer pass costs seconds to
# minutes of driver time while inferring nothing useful, so it is turned off
# for sessions that run these jobs.
CONSTRAINT_PROPAGATION_KEY = "spark.sql.constraintPropagation.enabled"


def build_session(
    app_name: str = "cityblotter",
    master: str | None = None,
    shuffle_partitions: int | None = None,
    extra: dict[str, str] | None = None,
) -> SparkSession:
    """A session configured for these jobs.

    Adaptive execution is on, so shuffle partitions coalesce after the small
    count aggregates and skewed joins are split at run time.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = {
        "spark.ui.enabled": "false",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
        CONSTRAINT_PROPAGATION_KEY: "false",
        # The JVM never compiles methods above 8,000 bytes; longer gate chains run
        # faster as separate operators than in one interpreted method.
        "spark.sql.codegen.hugeMethodLimit": "8000",
    }
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for k, v in conf.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def tune_for_rule_plans(spark: SparkSession) -> None:
    """Turn off constraint inference, which is costly on the gated plans."""
    if spark.conf.get(CONSTRAINT_PROPAGATION_KEY, "true") != "false":
        spark.conf.set(CONSTRAINT_PROPAGATION_KEY, "false")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder named by the session.

    Read from ``spark.checkpoint.dir``, else from a folder already given to
    ``SparkContext.setCheckpointDir``.  When neither is set, a local-mode
    session gets a fresh local folder (set through ``setCheckpointDir``, since
    the setting itself cannot change at run time); any other master must name
    a shared folder, because executors cannot see a local one.
    """
    root = spark.conf.get(CHECKPOINT_DIR_KEY, None)
    if root:
        return root.rstrip("/")
    given = spark.sparkContext.getCheckpointDir()
    if given:
        return given.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(
            f"{CHECKPOINT_DIR_KEY} is not set; name a folder every executor can reach"
        )
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="cityblotter-"))
    return spark.sparkContext.getCheckpointDir().rstrip("/")


def shared_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder path under the shared checkpoint folder.

    The path is not created here; Spark writers create it.  Each call returns a
    fresh name so concurrent or repeated runs never overwrite each other.
    """
    return f"{checkpoint_root(spark)}/{purpose}-{uuid.uuid4().hex[:12]}"


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make ``DataFrame.checkpoint()`` write under the shared checkpoint folder."""
    root = checkpoint_root(spark)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)


def path_join(base: str, *parts: str) -> str:
    """Join storage paths with '/', keeping any URI scheme of ``base``."""
    out = base.rstrip("/")
    for p in parts:
        out = f"{out}/{p.strip('/')}"
    return out
