"""Spark session defaults and the shared work folder for written tables."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job relies on. Timestamps in the tables carry no zone, so
# the session zone is pinned to keep day and hour boundaries stable.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(app_name: str = "chairside", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create or reuse a session with the defaults above.

    ``master`` is only set when given, so cluster launchers keep control of it.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster this must be set by the operator (a reliable, shared
    filesystem). Only a local-mode session without the setting gets a folder
    of its own, so tests run anywhere.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        current = spark.sparkContext.getCheckpointDir()
        if current:
            return current
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
        root = tempfile.mkdtemp(prefix="chairside-")
        spark.conf.set("spark.checkpoint.dir", root)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


# How many times the size of its files a table's rows may take in memory. Few
# different values, as in slots and requests, pack to a thirtieth.
ROWS_TO_FILES = 30.0


def size_tables_by_rows(spark: SparkSession) -> None:
    """Let Spark estimate tables by the memory of their rows instead of the size of their files.

    Otherwise it broadcasts tables that the driver can't hold. Small ones are
    still broadcast. A factor that the session already has stays.
    """
    setting = "spark.sql.sources.fileCompressionFactor"
    if float(spark.conf.get(setting)) == 1:
        spark.conf.set(setting, str(ROWS_TO_FILES))


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder path under the checkpoint root for one job run's outputs."""
    return f"{checkpoint_root(spark)}/chairside/{name}-{uuid.uuid4().hex[:12]}"


def stage(df, name: str):
    """Write ``df`` once to a fresh Parquet folder under the checkpoint root and read it back.

    This cuts the lineage like a reliable checkpoint, but computes ``df``
    only once (a checkpoint recomputes its input unless it is cached), and
    the staged copy survives the loss of any executor.
    """
    spark = df.sparkSession
    size_tables_by_rows(spark)
    path = new_work_dir(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
