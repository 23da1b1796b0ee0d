"""Intermediate tables in the folder that all executors share.

A written table cuts the lineage of what is read from it, so the loss of an executor never repeats the steps before
it, and it's computed once however often it's used.  The tables lie under ``spark.checkpoint.dir``; a retention rule
on that folder removes them when the job is over.
"""

from __future__ import annotations

import tempfile

from pyspark.sql import DataFrame, SparkSession

from wxverify.session import scratch_path


def written(df: DataFrame, name: str) -> DataFrame:
    """``df`` as a table written once to the shared folder."""
    spark = df.sparkSession
    _name_folder(spark)
    path = scratch_path(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def free_name(df: DataFrame, name: str) -> str:
    """``name``, or a longer one if ``df`` has such a column."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def _name_folder(spark: SparkSession) -> None:
    """In local mode, where driver and tasks share a disk, an unset folder becomes a new temporary one."""
    context = spark.sparkContext
    named = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if not named and context.master.startswith("local") and not context.master.startswith("local-cluster"):
        context.setCheckpointDir(tempfile.mkdtemp(prefix="run-"))
