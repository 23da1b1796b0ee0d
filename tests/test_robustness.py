"""Cases that the sample tables don't hold, on small made-up rows worked out by hand."""

import datetime as dt
import glob

import pytest
from pyspark.sql import functions as F

from wxverify.functions.numbers import parse_number
from wxverify.operators import scores as score_ops
from wxverify.operators import truth as truth_ops
from wxverify.operators.detail import skill_vs_persistence
from wxverify.plans import ingest
from wxverify.schemas import FORECAST_DOCS, SCORES, STATION_OBS
from wxverify.sources import documents, observations, sinks
from wxverify.sources.zones import clean_zones, station_lookup
from wxverify.streaming import truth as truth_stream

ZONES = "zone string, c_region string, icao string, wban string, lat double, lon double"


def test_oversized_region_is_set_aside(spark):
    raw = spark.createDataFrame([("A", "12345678901", "KAAA", None, 1.0, 1.0), ("B", "2", "KBBB", None, 1.0, 1.0)], ZONES)
    good, rejects = clean_zones(raw)
    assert [r.zone for r in good.collect()] == ["B"]
    assert [r.reason for r in rejects.collect()] == ["c_region is not a whole number"]


def test_numbers_with_suffixes_are_not_numbers(spark):
    texts = ["72F", "30d", "0x1p3", "Infinity", "NaN", " 72.5 ", "-.5", "1e2", "7.", None]
    df = spark.createDataFrame([(t,) for t in texts], "t string").select(parse_number("t").alias("v"))
    assert [r.v for r in df.collect()] == [None, None, None, None, None, 72.5, -0.5, 100.0, 7.0, None]


def test_every_zone_has_all_hours(spark):
    raw = spark.createDataFrame([("P", "1", "PANC", None, 1.0, 1.0), ("N", "2", None, None, 1.0, 1.0)], ZONES)
    none = observations.parse_observations(spark.createDataFrame([], STATION_OBS))[0]
    rows = truth_ops.hourly_truth(none, station_lookup(clean_zones(raw)[0]), "2026-03-01", "2026-03-01").collect()
    assert len(rows) == 48
    assert {(r.zone, r.tmpf_observed, r.n_obs_in_window) for r in rows} == {("P", None, 0), ("N", None, 0)}


def test_nothing_may_follow_the_root_element(spark):
    # Made-up documents; only the first two are well-formed to their end.
    good = ("<?xml version='1.0'?><!-- <x> --><dwml><data><time-layout><layout-key>k</layout-key>"
            "<start-valid-time>2026-04-18T13:00:00-04:00</start-valid-time></time-layout><parameters>"
            "<temperature type='hourly' time-layout='k'><value>70</value></temperature></parameters></data></dwml>")
    tails = ["", "\n<!-- end --> ", "text", good[21:], "<more/>"]
    rows = [(str(i), 1.0, 2.0, dt.datetime(2026, 4, 18, 17, 37), good + t) for i, t in enumerate(tails)]
    rejects = documents.document_rejects(documents.parse_documents(spark.createDataFrame(rows, FORECAST_DOCS))).collect()
    assert {(r.location_name, r.reason) for r in rejects} == {(i, "not well-formed XML") for i in "234"}


def test_documents_are_parsed_once(spark, data_dir):
    for report in (ingest.snapshot_ingest, ingest.snapshot_ingest_rejects):
        plan = report(spark, f"{data_dir}/sf0.001")._jdf.queryExecution().optimizedPlan().toString()
        assert plan.count("from_xml") + plan.count("xmltostructs") == 1


def test_one_date_is_written_by_several_tasks(spark, scratch):
    rows = spark.range(20_000).select(F.lit("2026-03-01").alias("day"), "id")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        sinks.replace_partitions(rows, f"{scratch}/t", "day", ("id",))
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert len(glob.glob(f"{scratch}/t/day=2026-03-01/*.parquet")) > 1
    assert spark.read.parquet(f"{scratch}/t").count() == 20_000


def test_rows_without_an_order_are_stored_by_the_tasks_that_hold_them(spark, scratch, monkeypatch):
    rows = spark.range(0, 300, 1, 3).select((F.col("id") % 5).cast("string").alias("day"), "id")
    for open_files in (64, 2):
        monkeypatch.setattr(sinks, "OPEN_FILES", open_files)
        sinks.replace_partitions(rows, f"{scratch}/{open_files}", "day")
        assert len(glob.glob(f"{scratch}/{open_files}/day=0/*.parquet")) == 3
        assert sorted(map(tuple, spark.read.parquet(f"{scratch}/{open_files}").select("id", F.col("day").cast("int")).collect())) == [(i, i % 5) for i in range(300)]
    assert spark.conf.get(sinks.OPEN_FILES_SETTING, None) in (None, "0")


def test_replacing_a_few_keys_leaves_stored_rows_where_they_are(spark, scratch, monkeypatch):
    plans, stage = {}, sinks.stage

    def planned(df, name="stage"):
        plans[name] = df._jdf.queryExecution().executedPlan().toString()
        return stage(df, name)

    monkeypatch.setattr(sinks, "stage", planned)
    rows = lambda first, place: spark.range(first, first + 4).select(F.lit("a").alias("day"), F.lit(place).alias("place"), "id")
    for new in (rows(0, "x").unionByName(rows(0, "y")), rows(10, "y")):
        sinks.replace_keys(new, f"{scratch}/t", "day", ("place",))
    assert "SortMergeJoin" not in plans["replaced-rows"]
    stored = spark.read.parquet(f"{scratch}/t").select("place", "id").collect()
    assert sorted(map(tuple, stored)) == [("x", i) for i in range(4)] + [("y", i) for i in range(10, 14)]


def test_truth_stream_survives_a_batch_without_readable_times(spark, scratch):
    raw = spark.createDataFrame([("Z", "1", "KABC", None, 1.0, 1.0)], ZONES)
    zl = clean_zones(raw)[0]
    for rows in ([("ABC", "no time", "1")], [("ABC", "2026-03-01 11:53", "50.0"), ("ABC", "2026-03-01 23:53", "45.0")]):
        spark.createDataFrame(rows, STATION_OBS).coalesce(1).write.mode("append").parquet(f"{scratch}/landing")
        stream = spark.readStream.schema(STATION_OBS).parquet(f"{scratch}/landing")
        query = truth_stream.start_hourly_truth(stream, zl, f"{scratch}/store", f"{scratch}/ck", "2026-03-01", "2026-03-01")
        query.awaitTermination()
        assert query.exception() is None
    truth_stream.close_all_windows(spark, f"{scratch}/store", zl, "2026-03-01", "2026-03-01")
    noon = truth_stream.read_truth(spark, f"{scratch}/store").where("hour(valid_ts_utc) = 12").first()
    assert (noon.tmpf_observed, noon.obs_minute_offset) == (50.0, -7)


def _scores(spark, *rows):
    """Made-up daily scores of one zone, source and bucket: (date, n, mae)."""
    return spark.createDataFrame([(d, "Z", "noaa", "6-24h", n, m, 0.0, m, m) for d, n, m in rows], SCORES)


def test_pooled_accuracy_weighs_days_and_trailing_mae_does_not(spark):
    scores = _scores(spark, ("2026-03-01", 1, 4.0), ("2026-03-02", 3, 2.0))
    assert score_ops.pooled_accuracy(scores).first().weighted_mae == 2.5
    trailing = score_ops.trailing_mae(scores, "2026-03-02", 7, "noaa", "6-24h").first()
    assert 3.0 in tuple(trailing)


def test_persistence_holds_the_last_reading_before_the_issue(spark):
    t = lambda h, m=0: dt.datetime(2026, 3, 1, h, m)
    # Issued at 12:07: the 11:53 reading (50) is held. It stands for the 12:00 hour, which is therefore left out.
    detail = spark.createDataFrame(
        [("Z", "noaa", "0-6h", t(12, 7), t(12), 50.0, 1.0), ("Z", "noaa", "0-6h", t(12, 7), t(13), 54.0, 2.0)],
        "zone string, source string, bucket string, snapshot_ts_utc timestamp, valid_ts_utc timestamp, tmpf_observed double, abs_error double",
    )
    readings = spark.createDataFrame([("Z", t(11, 53), 50.0), ("Z", t(12, 10), 99.0), ("Z", t(12, 1), None)], "zone string, ts timestamp, tmpf double")
    row = skill_vs_persistence(detail, readings).first()
    assert (row.n, row.mae, row.mae_persistence, row.skill) == (1, 2.0, 4.0, 0.5)
    # With nothing read since 7:53 or the day before, that reading is held.
    for old in (t(7, 53), t(7, 53) - dt.timedelta(days=1)):
        sparse = spark.createDataFrame([("Z", old - dt.timedelta(hours=3), 10.0), ("Z", old, 50.0), ("Z", t(12, 10), 99.0)], readings.schema)
        row = skill_vs_persistence(detail, sparse).first()
        assert (row.n, row.mae, row.mae_persistence) == (2, 1.5, 2.0)
