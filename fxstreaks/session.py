"""Session defaults and the shared work folder.

Jobs that publish files (snapshots, quarantines, staged tables, stream
checkpoints) need a folder every executor can reach.  On a cluster that is
the folder named by ``spark.checkpoint.dir``; we read it from the session and
only fall back to a fresh local folder when the setting is absent (local
runs and tests).
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Rows that one task groups by their keys in memory.
ROWS_PER_TASK = 500_000

# Settings the jobs rely on: UTC day boundaries, adaptive execution for
# partition coalescing, skew splitting and runtime broadcast decisions.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def build_session(master: str | None = None, app_name: str = "fxstreaks", **conf: str) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs expect."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **conf}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def runs_locally(spark: SparkSession) -> bool:
    """Whether driver and executors are one process."""
    master = spark.sparkContext.master
    return master == "local" or master.startswith("local[")


def tasks_for(rows: DataFrame) -> int:
    """So many tasks that the share of each stays the same as ``rows`` grow; for a stored table, only its footers are read."""
    return max(rows.sparkSession.sparkContext.defaultParallelism, -(-rows.count() // ROWS_PER_TASK))


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and written intermediate tables.

    Uses ``spark.checkpoint.dir`` (or the context's checkpoint folder) when set.
    Otherwise a fresh local folder is created and registered if Spark runs in
    this process; on a cluster the executors could not share it, so that is an
    error.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        if not runs_locally(spark):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="fxstreaks-checkpoints-"))
        root = spark.sparkContext.getCheckpointDir()
    return root.rstrip("/")


def work_path(spark: SparkSession, name: str) -> str:
    """A new, unused path under the shared folder for one job's outputs."""
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, on any file system that Spark reads."""
    target = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(target)


def folder_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the ``name=value`` folders directly under ``path``; none if it does not exist."""
    if not path_exists(spark, path):
        return []
    target = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    found = target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).listStatus(target)
    return sorted(status.getPath().getName() for status in found if "=" in status.getPath().getName())
