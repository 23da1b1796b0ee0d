"""The nightly run: documents, truth, scored pairs and scores, each stored before the next step reads it.

A store holds five tables: ``history`` and ``rejects`` by snapshot date, ``truth`` by UTC date, ``hourly_detail`` and
``daily_by_bucket`` by target date.  Each step replaces only the snapshots, dates or score keys that it worked out
anew, from a completed copy.  So a run that was cut off is simply started again, and a second run changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wxverify.operators import scores as score_ops
from wxverify.operators import scoring
from wxverify.plans import defaults, inputs, truth
from wxverify.schemas import FORECAST_HOURLY, HOURLY_TRUTH, SCORE_DETAIL, SCORES, STORED_HISTORY, STORED_REJECTS
from wxverify.session import scratch_path, use_utc
from wxverify.sources import documents
from wxverify.sources.sinks import path_exists, read_scores, replace_keys, replace_partitions, stage, upsert_scores
from wxverify.sources.tables import read_table, table_path

SNAPSHOT = ("location_name", "snapshot_ts_utc")


def _seed(spark: SparkSession, root: str, store: str) -> None:
    """A new store begins with the history, pairs and scores that ``root`` holds already."""
    by_snapshot = lambda df: df.withColumn("snapshot_date", F.to_date("snapshot_ts_utc"))
    begin = (
        ("history", "forecast_hourly", lambda _: by_snapshot(inputs.history(spark, root)), "snapshot_date", ()),
        (inputs.DETAIL, "hourly_detail", lambda df: df, "asos_date", ()),
        (inputs.SCORES_BY_BUCKET, "score_history", lambda df: df, "asos_date", ("zone", "source", "bucket")),
    )
    for name, table, rows, partition, order in begin:
        if not path_exists(spark, f"{store}/{name}") and path_exists(spark, table_path(root, table)):
            replace_partitions(rows(read_table(spark, root, table)), f"{store}/{name}", partition, order)


def store_documents(spark: SparkSession, root: str, store: str) -> None:
    """Parse the landed documents once and put their snapshots into the stored history, and rejected ones beside it."""
    parsed = stage(documents.parse_documents(read_table(spark, root, "forecast_docs")), "parsed-documents")
    dated = lambda df, schema: df.withColumn("snapshot_date", F.to_date("snapshot_ts_utc")).select(*schema.fieldNames())
    replace_keys(dated(documents.document_rows(parsed), STORED_HISTORY), f"{store}/history", "snapshot_date", SNAPSHOT)
    replace_keys(dated(documents.document_rejects(parsed), STORED_REJECTS), f"{store}/rejects", "snapshot_date", SNAPSHOT)


def score_stored(spark: SparkSession, root: str, store: str, start: str, end: str) -> None:
    """Score the period from the stored history and truth, and store pairs and scores."""
    zl = inputs.zone_list(spark, root)
    in_period = lambda df: df.where(F.to_date("valid_ts_utc").between(F.to_date(F.lit(start)), F.to_date(F.lit(end))))
    public = scoring.public_forecasts(spark.read.schema(STORED_HISTORY).parquet(f"{store}/history"), zl, start, end)
    vendor = in_period(inputs.vendor_forecasts(spark, root, zl))
    pairs = stage(scoring.score_detail(scoring.unified_forecasts(public, vendor), in_period(read_truth(spark, store))), "scored-pairs")
    replace_partitions(pairs, f"{store}/{inputs.DETAIL}", "asos_date")
    upsert_scores(spark, f"{store}/{inputs.SCORES_BY_BUCKET}", scoring.score_by_bucket(pairs))


def read_truth(spark: SparkSession, store: str) -> DataFrame:
    """The stored hourly truth."""
    return spark.read.schema(HOURLY_TRUTH).parquet(f"{store}/truth")


def run_nightly_refresh(
    spark: SparkSession, root: str, store: str, start: str = defaults.PERIOD_START, end: str = defaults.PERIOD_END
) -> None:
    """Bring ``store`` up to date with what has landed in ``root``, for target dates ``start`` through ``end``."""
    use_utc(spark)
    _seed(spark, root, store)
    store_documents(spark, root, store)
    truth.write_hourly_truth(spark, root, f"{store}/truth", start, end)
    score_stored(spark, root, store, start, end)


def _refreshed(spark: SparkSession, root: str) -> str:
    use_utc(spark)
    store = scratch_path(spark, "nightly-store")
    run_nightly_refresh(spark, root, store)
    return store


def nightly_refresh(spark: SparkSession, root: str) -> DataFrame:
    """Pooled accuracy from the stored scores after a whole nightly run into a new store."""
    return score_ops.pooled_accuracy(read_scores(spark, f"{_refreshed(spark, root)}/{inputs.SCORES_BY_BUCKET}"))


def read_store(spark: SparkSession, store: str) -> DataFrame:
    """Every row of the five stored tables, named by ``stored_table``; columns that a table lacks are NULL."""
    tables = {
        "history": ("history", FORECAST_HOURLY),
        "rejects": ("rejects", STORED_REJECTS),
        "truth": ("truth", HOURLY_TRUTH),
        "detail": (inputs.DETAIL, SCORE_DETAIL),
        "scores": (inputs.SCORES_BY_BUCKET, SCORES),
    }
    types = {f.name: f.dataType for _, schema in tables.values() for f in schema.fields if f.name != "snapshot_date"}
    out = None
    for name, (folder, schema) in tables.items():
        path = f"{store}/{folder}"
        rows = spark.read.schema(schema).parquet(path) if path_exists(spark, path) else spark.createDataFrame([], schema)
        held = set(schema.fieldNames())
        part = rows.select(F.lit(name).alias("stored_table"), *(F.col(c) if c in held else F.lit(None).cast(t).alias(c) for c, t in types.items()))
        out = part if out is None else out.unionByName(part)
    return out


def nightly_refresh_store(spark: SparkSession, root: str) -> DataFrame:
    """All tables that a whole nightly run into a new store leaves behind."""
    return read_store(spark, _refreshed(spark, root))
