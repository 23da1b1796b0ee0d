"""Streams on small made-up feeds: late readings, restarts and replays end in the batch result."""

import os

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from tests import comparing
from wxverify.operators import truth as truth_ops
from wxverify.schemas import STATION_OBS
from wxverify.sources import observations
from wxverify.sources.sinks import not_stored
from wxverify.sources.zones import station_lookup
from wxverify.streaming import final_truth
from wxverify.streaming import truth as truth_stream

# Made-up station feed: the 12:58 reading arrives after 14:xx readings (late), one row has a broken time.
BATCHES = [
    [("ABC", "2026-03-01 11:53", "50.0"), ("ABC", "2026-03-01 12:40", "M"), ("XYZ", "2026-03-01 12:10", "40.0")],
    [("ABC", "2026-03-01 14:05", "55.0"), ("ABC", "2026-03-01 14:53", "56.0"), ("ABC", "bad time", "1")],
    [("ABC", "2026-03-01 12:58", "52.5"), ("ABC", "2026-03-01 23:53", "45.0"), ("ABC", "2026-03-01 14:05", "55.0")],
]


def _land(folder, i, rows):
    os.makedirs(folder, exist_ok=True)
    t = pa.table({"station": [r[0] for r in rows], "valid": [r[1] for r in rows], "tmpf": [r[2] for r in rows]})
    pq.write_table(t, os.path.join(folder, f".tmp-{i}"))
    os.rename(os.path.join(folder, f".tmp-{i}"), os.path.join(folder, f"part-{i:04d}.parquet"))


def _zones(spark):
    return spark.createDataFrame(
        [("Z1", 1, "KABC", None, 0.0, 0.0, 0, 0), ("Z2", 2, "KXYZ", None, 0.0, 0.0, 1, 1)],
        "zone string, c_region int, icao string, wban string, lat double, lon double, row_order int, last_row int",
    )


def _run(spark, landing, zl, store, ckpt):
    stream = spark.readStream.schema(STATION_OBS).option("maxFilesPerTrigger", 1).parquet(landing)
    q = truth_stream.start_hourly_truth(stream, zl, store, ckpt, "2026-03-01", "2026-03-02")
    q.awaitTermination()
    assert q.exception() is None


def test_truth_stream_equals_batch_with_late_readings(spark, scratch):
    landing, store, ckpt = (f"{scratch}/{x}" for x in ("landing", "store", "checkpoint"))
    zl = _zones(spark)
    _land(landing, 0, BATCHES[0])
    _land(landing, 1, BATCHES[1])
    _run(spark, landing, zl, store, ckpt)
    emitted = truth_stream.read_truth(spark, store)
    # Hours whose window is still open are not emitted yet.
    assert emitted.filter(F.col("valid_ts_utc") >= F.lit("2026-03-01 14:30:00").cast("timestamp")).count() == 0
    _land(landing, 2, BATCHES[2])
    _run(spark, landing, zl, store, ckpt)  # restart from the checkpoint
    truth_stream.close_all_windows(spark, store, zl, "2026-03-01", "2026-03-02")
    got = [tuple(r) for r in truth_stream.read_truth(spark, store).collect()]

    raw = spark.createDataFrame([r for b in BATCHES for r in b], STATION_OBS)
    readings = observations.distinct_readings(observations.parse_observations(raw)[0])
    expected = [tuple(r) for r in truth_ops.hourly_truth(readings, station_lookup(zl), "2026-03-01", "2026-03-02").collect()]
    assert len(got) == 2 * 2 * 24
    assert comparing.same_rows(got, expected)
    # The late 12:58 reading replaced the 13:00 hour emitted before it arrived.
    row = [r for r in got if r[1] == "Z1" and r[0].hour == 13 and r[0].day == 1][0]
    assert (row[4], row[5]) == (52.5, -2)

    # A replay of the whole run from the same checkpoint changes nothing.
    _run(spark, landing, zl, store, ckpt)
    truth_stream.close_all_windows(spark, store, zl, "2026-03-01", "2026-03-02")
    assert comparing.same_rows([tuple(r) for r in truth_stream.read_truth(spark, store).collect()], expected)


def test_final_truth_is_published_once(spark, scratch):
    """Made-up feed: half past serves both hours, a reading within the wait counts, and one after it doesn't."""
    batches = [
        [("ABC", "2026-03-01 11:53", "50.0"), ("ABC", "2026-03-01 12:30", "51.0"), ("XYZ", "2026-03-01 23:45", "1.0")],
        [("ABC", "2026-03-01 12:01", "52.0"), ("NONE", "2026-03-02 12:30", "1.0")],
        [("ABC", "2026-03-01 13:00", "53.0"), ("NONE", "2026-03-02 12:31", "1.0")],
        [("ABC", "2026-03-01 12:00", "54.0"), ("ABC", "2026-03-01 13:01", "M")],
        [("NONE", "2026-03-03 00:00", "1.0")],
    ]
    landing, store, ckpt = (os.path.join(scratch, x) for x in ("landing", "store", "checkpoint"))
    for part in (batches[:2], batches[2:]):
        for rows in part:
            _land(landing, len(os.listdir(landing)) if os.path.isdir(landing) else 0, rows)
        stream = spark.readStream.schema(STATION_OBS).option("maxFilesPerTrigger", 1).parquet(landing)
        query = final_truth.start_final_truth(stream, _zones(spark), store, ckpt)
        query.awaitTermination()
    got = sorted((r.zone, r.valid_ts_utc.hour, r.tmpf_observed, r.obs_minute_offset, r.n_obs_in_window) for r in final_truth.read_final_truth(spark, store).collect())
    assert got == [("Z1", 12, 52.0, 1, 3), ("Z1", 13, 53.0, 0, 3)]


def test_stored_keys_are_merged_and_not_sent_through_the_driver(spark):
    """Even if the stored table looks small: sorted keys are small as a file but large in memory."""
    new = spark.createDataFrame([("a", 1, 5.0), ("a", 2, 6.0), (None, 1, 7.0)], "place string, hour int, temp double")
    stored = spark.createDataFrame([("a", 1, 0.0), ("b", 2, 0.0)], new.schema)
    left = not_stored(new, stored, ("place", "hour"))
    assert "Broadcast" not in left._jdf.queryExecution().executedPlan().toString()
    assert sorted(r.temp for r in left.collect()) == [6.0, 7.0]
