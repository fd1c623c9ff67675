"""Spark session helpers and the shared work folder.

Jobs that must write (tables, rejects, streaming checkpoints) put their files
under the folder named by ``spark.checkpoint.dir``. On a cluster that setting
must point at shared storage; the library only chooses its own folder when the
setting is missing and Spark runs in local mode.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

# Session settings that every job here relies on: adaptive execution for
# runtime re-planning (coalescing, skew joins, broadcast conversion) and a
# fixed SQL time zone so zone-dependent built-ins never vary by host.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    # CSV column pruning hides short and long rows from the corrupt column.
    "spark.sql.csv.parser.columnPruning.enabled": "false",
}


def local_session(app_name: str = "brewline", cores: int | str = "*",
                  shuffle_partitions: int = 8, extra: dict | None = None) -> SparkSession:
    """A local session with the settings the library expects (tests, benchmarks)."""
    builder = SparkSession.builder.master(f"local[{cores}]").appName(app_name)
    conf = dict(DEFAULT_CONF)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf["spark.driver.memory"] = "8g"
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    ensure_checkpoint_dir(spark)
    return spark


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the shared checkpoint folder, choosing one only when it is unset.

    The cluster names its shared folder in ``spark.checkpoint.dir``. A local
    session without one gets a fresh folder under the system temp directory;
    a cluster session without one is an error, because a machine-local folder
    would not survive the loss of an executor.
    """
    sc = spark.sparkContext
    configured = sc.getConf().get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if configured:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(configured)
        return sc.getCheckpointDir() or configured
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder on shared storage")
    folder = tempfile.mkdtemp(prefix="brewline-ckpt-")
    sc.setCheckpointDir(folder)
    return sc.getCheckpointDir() or folder


def work_root(spark: SparkSession) -> str:
    """Root folder for tables and checkpoints written by jobs."""
    root = ensure_checkpoint_dir(spark)
    if root.startswith("file:"):
        root = root[len("file:"):]
    return root


def new_run_dir(spark: SparkSession, label: str) -> str:
    """A folder that belongs to one run of one job; nothing else writes there."""
    return os.path.join(work_root(spark), "runs", f"{label}-{uuid.uuid4().hex[:12]}")
