"""Session-level helpers: where tables live and where jobs may write.

Jobs never create a session; the caller brings one.  Tables are read from a
data folder given as an argument.  Jobs that publish tables (stages,
quarantine, the serving table, stream checkpoints) write under a warehouse
folder taken from the session: ``contrail.warehouse.dir`` if set, otherwise a
``contrail`` folder inside ``spark.checkpoint.dir``, the shared folder a
cluster names for checkpoints.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

WAREHOUSE_CONF = "contrail.warehouse.dir"
#: Names a run, so that starting a job again under the same name goes on where it stopped.
RUN_NAME_CONF = "contrail.run.name"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` stored as ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The checkpoint folder the session names, or None when it names none."""
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured
    return spark.sparkContext.getCheckpointDir()


def warehouse_dir(spark: SparkSession) -> str:
    """Root folder for tables this library publishes."""
    configured = spark.conf.get(WAREHOUSE_CONF, None)
    if configured:
        return configured.rstrip("/")
    base = checkpoint_dir(spark)
    if not base:
        raise RuntimeError(
            f"set {WAREHOUSE_CONF} or spark.checkpoint.dir to a shared folder before running jobs that write tables"
        )
    return base.rstrip("/") + "/contrail"


def run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the warehouse."""
    return f"{warehouse_dir(spark)}/{job}/run-{uuid.uuid4().hex[:12]}"


def resumable_dir(spark: SparkSession, job: str) -> str:
    """The folder of ``job`` for the run that the session names; a fresh one if it names none."""
    name = spark.conf.get(RUN_NAME_CONF, None)
    return f"{warehouse_dir(spark)}/{job}/named-{name}" if name else run_dir(spark, job)


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make sure ``SparkContext.checkpoint`` has a folder; reuse the session's setting."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    target = checkpoint_dir(spark) or (warehouse_dir(spark) + "/_checkpoints")
    sc.setCheckpointDir(target)
    return sc.getCheckpointDir() or target
