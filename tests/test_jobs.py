"""Jobs that write: re-runs leave stored tables unchanged, failures write nothing."""

import pytest
from wxverify.plans import exports, ingest, truth
from wxverify.schemas import SCORES
from wxverify.sources.sinks import read_partitions, upsert_scores


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_hourly_truth_partitions(spark, data_dir, scratch):
    truth.write_hourly_truth(spark, f"{data_dir}/sf0.001", f"{scratch}/truth", "2026-03-01", "2026-03-02")
    t = spark.read.parquet(f"{scratch}/truth")
    assert t.select("valid_date").distinct().count() == 2
    assert t.groupBy("zone", "valid_date").count().filter("count != 24").count() == 0


def test_history_compact_publishes_after_write(spark, data_dir, scratch):
    root = f"{data_dir}/sf0.001"
    v1 = exports.run_history_compact(spark, root, f"{scratch}/compact")
    got = exports.read_compacted(spark, f"{scratch}/compact").drop("snapshot_date")
    assert got.count() == exports.history_compact(spark, root).count()
    v2 = exports.run_history_compact(spark, root, f"{scratch}/compact")
    assert v2 != v1 and spark.read.parquet(v1).count() == got.count()


def test_snapshot_ingest_rerun_adds_nothing(spark, data_dir, scratch):
    root = f"{data_dir}/sf0.001"
    ingest.run_snapshot_ingest(spark, root, f"{scratch}/history", f"{scratch}/rejects")
    n = spark.read.parquet(f"{scratch}/history").count()
    assert n == ingest.snapshot_ingest(spark, root).count()
    ingest.run_snapshot_ingest(spark, root, f"{scratch}/history", f"{scratch}/rejects")
    assert spark.read.parquet(f"{scratch}/history").count() == n


def test_only_touched_dates_of_the_scores_are_read(spark, scratch):
    """Made-up scores of two dates; a table of many dates isn't listed as a whole."""
    row = lambda day, mae: (day, "Z", "noaa", "0-6", 1, mae, 0.0, 1.0, 1.0)
    upsert_scores(spark, scratch, spark.createDataFrame([row("2026-03-01", 1.0), row("2026-03-02", 2.0)], SCORES))
    part = read_partitions(spark, scratch, SCORES, "asos_date", ["2026-03-02", "2026-03-09"])
    assert [r.mae for r in part.collect()] == [2.0] and all("asos_date=2026-03-02" in f for f in part.inputFiles())
    assert read_partitions(spark, scratch, SCORES, "asos_date", ["2026-03-09"]).count() == 0
