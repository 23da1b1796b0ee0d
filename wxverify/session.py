"""Session settings the library relies on.

All times in this domain are UTC, so date parts and timestamp parsing must not
depend on the machine's zone.  ``use_utc`` pins the session time zone; the
other helpers find a shared folder for staged writes and checkpoints.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


#: Into so many parts rows are dealt at least, before runtime re-planning joins small ones.  Up to 200 need no sorting.
SHUFFLE_PARTS = 200
PARTS_SETTING = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"


def use_utc(spark: SparkSession) -> SparkSession:
    """Pin the session time zone to UTC and keep runtime re-planning on.

    Re-planning joins small parts of a shuffle but never divides those that a
    window or an aggregate needs whole.  So there are many to begin with, and a
    task's share stays small where a session names few for a large table.
    """
    named = (int(spark.conf.get(PARTS_SETTING, "1")), int(spark.conf.get("spark.sql.shuffle.partitions")))
    spark.conf.set(PARTS_SETTING, max(SHUFFLE_PARTS, *named))
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    spark.conf.set("spark.sql.adaptive.enabled", "true")
    spark.conf.set("spark.sql.adaptive.skewJoin.enabled", "true")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder the cluster names in ``spark.checkpoint.dir``.

    In local mode, where driver and tasks share a disk, an unset folder becomes
    a new temporary one.  On a cluster this raises: staging on a machine-local
    folder would not survive the loss of an executor.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    master = spark.sparkContext.master
    if not root and master.startswith("local") and not master.startswith("local-cluster"):
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="run-"))
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; set it to a shared folder that all executors can reach"
        )
    return root.rstrip("/")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder under the shared checkpoint root."""
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex}"
