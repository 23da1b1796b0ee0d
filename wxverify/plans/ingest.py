"""Document ingest: landed forecast documents become rows of the forecast history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wxverify.schemas import STORED_HISTORY, STORED_REJECTS
from wxverify.sources.documents import DOC_KEY
from wxverify.session import use_utc
from wxverify.sources import documents
from wxverify.sources.history import HISTORY_KEY
from wxverify.sources.sinks import append_partitions, not_stored, path_exists, stage
from wxverify.sources.tables import read_table


def _parsed(spark: SparkSession, root: str) -> DataFrame:
    use_utc(spark)
    return documents.parse_documents(read_table(spark, root, "forecast_docs"))


def snapshot_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Hourly forecast rows of every accepted landed document (repeated documents once)."""
    return documents.document_rows(_parsed(spark, root))


def snapshot_ingest_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Landed documents that yield no rows, with the reason."""
    return documents.document_rejects(_parsed(spark, root))


def append_new_rows(rows: DataFrame, history_path: str, rejects: DataFrame | None = None,
                    rejects_path: str | None = None) -> None:
    """Append parsed rows to the history (partitioned by UTC snapshot date), skipping rows already stored.

    Re-running on the same documents adds nothing: rows whose key is already
    in the history are left out, so a replay after a failure is harmless.
    """
    spark = rows.sparkSession
    # Stored first, as the days, the ranges to write and the rows themselves are each read from it.
    new = stage(rows.withColumn("snapshot_date", F.to_date("snapshot_ts_utc")), "new-rows")
    if path_exists(spark, history_path):
        # The batch's snapshot dates are few; a literal list prunes the stored history to them.
        days = [r.snapshot_date for r in new.select("snapshot_date").distinct().collect()]
        stored = spark.read.schema(STORED_HISTORY).parquet(history_path)
        new = not_stored(new, stored.filter(stored["snapshot_date"].isin(days)), HISTORY_KEY)
    append_partitions(new, history_path, "snapshot_date", ("location_name", "snapshot_ts_utc", "valid_ts_utc"))
    if rejects is not None and rejects_path is not None:
        rejects = rejects.withColumn("snapshot_date", F.to_date("snapshot_ts_utc"))
        if path_exists(spark, rejects_path):
            rejects = not_stored(rejects, spark.read.schema(STORED_REJECTS).parquet(rejects_path), DOC_KEY)
        rejects.select(*[f.name for f in STORED_REJECTS.fields]).write.mode("append").partitionBy(
            "snapshot_date"
        ).parquet(rejects_path)


def run_snapshot_ingest(spark: SparkSession, root: str, history_path: str, rejects_path: str) -> None:
    """Parse every landed document once, append its rows and write the rejects with a reason."""
    parsed = stage(_parsed(spark, root), "parsed-documents")
    append_new_rows(documents.document_rows(parsed), history_path, documents.document_rejects(parsed), rejects_path)
