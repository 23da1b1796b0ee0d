"""Read the stored tables of a data root with their declared schemas.

A data root is a folder holding one Parquet dataset per table, named
``<table>.parquet`` (a file or a folder of part files).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wxverify.schemas import TABLE_SCHEMAS


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str, with_row_order: bool = False) -> DataFrame:
    """Read ``name`` under ``root``.

    ``with_row_order`` adds ``row_order``, a sortable (file, row) position for
    tables whose meaning depends on the order rows were written in.
    """
    reader = spark.read
    schema = TABLE_SCHEMAS.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    df = reader.parquet(table_path(root, name))
    if with_row_order:
        df = df.withColumn(
            "row_order",
            F.struct(F.col("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("row")),
        )
    return df
