"""Session settings and the shared work folder of a job.

Jobs that write tables (loads, mart builds, exports, streams) put them under
a folder on shared storage.  That folder is the one the cluster names in
``spark.checkpoint.dir``; it is read from the session and only set when the
session has none (a local run or a test).
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_KEY = "spark.checkpoint.dir"


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The session's checkpoint folder, from the context or the configuration."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    return sc.getConf().get(CHECKPOINT_KEY, None) or spark.conf.get(CHECKPOINT_KEY, None)


def ensure_checkpoint_dir(spark: SparkSession, fallback: str) -> str:
    """Use the session's checkpoint folder, setting ``fallback`` only when there is none."""
    current = checkpoint_dir(spark)
    if current:
        if not spark.sparkContext.getCheckpointDir():
            spark.sparkContext.setCheckpointDir(current)
        return current
    spark.sparkContext.setCheckpointDir(fallback)
    return fallback


def shared_dir(spark: SparkSession, name: str) -> str:
    """The folder ``name`` under the shared checkpoint folder, where later runs find what this one leaves.

    A local-mode session without a checkpoint folder gets a new temporary
    one; on a cluster the folder must be configured, because a machine-local
    folder is not visible to the executors.
    """
    root = checkpoint_dir(spark)
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(f"{CHECKPOINT_KEY} is not set; jobs that write tables need a shared folder")
        root = ensure_checkpoint_dir(spark, tempfile.mkdtemp(prefix="usagelens-"))
    return f"{root.rstrip('/')}/{name}"


def work_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the shared checkpoint folder."""
    return shared_dir(spark, f"{job}-{uuid.uuid4().hex[:12]}")


def local_session(app: str = "usagelens", cores: str = "*", shuffle_partitions: int = 8) -> SparkSession:
    """A local session for development and tests (no web UI, adaptive execution on)."""
    return (SparkSession.builder.master(f"local[{cores}]").appName(app)
            .config("spark.ui.enabled", "false")
            .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
            .config("spark.sql.adaptive.enabled", "true")
            .config("spark.sql.session.timeZone", "UTC")
            .getOrCreate())
