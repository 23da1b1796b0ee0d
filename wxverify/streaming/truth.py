"""Continuous hourly truth from arriving station readings, late readings included.

State lives in plain tables under ``store``:

* ``readings/date=<d>/batch=<n>`` - parsed readings of each micro-batch (a
  replay overwrites its own part);
* ``watermark/slot=<0 or 1>`` - the newest reading time seen up to a batch;
  even and odd batches take turns, so a replay finds its predecessor's;
* ``truth/valid_date=<d>`` - the emitted hourly truth.

An hour is emitted once its window (30 minutes after the hour) lies behind
the newest reading time seen.  Each batch recomputes, from all readings seen
so far, the closed hours of the dates it touches - dates of hours its
readings can serve, and dates whose hours the watermark just closed - and
upserts them by (zone, valid_ts_utc).  ``close_all_windows`` finishes the
period when the feed ends.  The result then equals the batch truth job.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from wxverify.operators import truth as truth_ops
from wxverify.sources import observations
from wxverify.sources.sinks import not_stored, stage, staged_replace_partitions
from wxverify.sources.zones import station_lookup
from wxverify.streaming.common import path_exists, read_readings, start_batches, write_readings

WINDOW = dt.timedelta(minutes=truth_ops.WINDOW_MIN)
KEY = ("zone", "valid_ts_utc")


WATERMARK = "batch long, max_ts timestamp"


def _watermark(spark: SparkSession, store: str, before: int | None = None):
    """The newest reading time seen, or seen by the batches before ``before``."""
    slots = [s for s in (f"{store}/watermark/slot={i}" for i in (0, 1)) if path_exists(spark, s)]
    if not slots:
        return None
    seen = spark.read.schema(WATERMARK).parquet(*slots)
    return (seen if before is None else seen.filter(F.col("batch") < before)).agg(F.max("max_ts")).first()[0]


def _dates(lo: dt.date, hi: dt.date) -> list[dt.date]:
    return [lo + dt.timedelta(days=i) for i in range((hi - lo).days + 1)]


def refresh_dates(
    spark: SparkSession,
    store: str,
    zone_list: DataFrame,
    dates: list[dt.date],
    closed_before,
) -> None:
    """Recompute the closed hours (hour + window < ``closed_before``) of ``dates`` and upsert them."""
    if not dates or not path_exists(spark, f"{store}/readings"):
        return
    lo, hi = min(dates), max(dates)
    readings = observations.distinct_readings(read_readings(spark, f"{store}/readings", lo, hi))
    t = truth_ops.hourly_truth(readings, station_lookup(zone_list), lo.isoformat(), hi.isoformat())
    t = t.withColumn("valid_date", F.to_date("valid_ts_utc")).filter(F.col("valid_date").isin(dates))
    if closed_before is not None:
        t = t.filter(F.col("valid_ts_utc") + F.expr(f"INTERVAL {truth_ops.WINDOW_MIN} MINUTES") < F.lit(closed_before))
    if path_exists(spark, f"{store}/truth"):
        old = spark.read.parquet(f"{store}/truth").filter(F.col("valid_date").isin(dates))
        t = stage(t, "batch-truth")
        t = not_stored(old, t, KEY).unionByName(t.select(*old.columns))
    staged_replace_partitions(t, f"{store}/truth", "valid_date", ("zone", "valid_ts_utc"))


def start_hourly_truth(
    raw_readings: DataFrame,
    zone_list: DataFrame,
    store: str,
    checkpoint: str,
    start: str,
    end: str,
    available_now: bool = True,
) -> StreamingQuery:
    """Maintain ``store/truth`` from a stream of raw station readings (station, valid, tmpf text)."""
    first, last = dt.date.fromisoformat(start), dt.date.fromisoformat(end)

    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        parsed, _ = observations.parse_observations(batch)
        mine = write_readings(parsed, f"{store}/readings", batch_id)
        old_wm = _watermark(spark, store, before=batch_id)
        wm = max((t for t in (old_wm, mine.agg(F.max("ts")).first()[0]) if t is not None), default=None)
        newest = spark.createDataFrame([(batch_id, wm)], WATERMARK)
        newest.coalesce(1).write.mode("overwrite").parquet(f"{store}/watermark/slot={batch_id % 2}")
        if wm is None:
            return
        # Dates of the hours this batch's readings can serve (a reading serves hours up to 30 min away).
        touched = {
            r.d
            for r in mine.select(
                F.explode(F.array(F.to_date(F.col("ts") - F.expr("INTERVAL 30 MINUTES")),
                                  F.to_date(F.col("ts") + F.expr("INTERVAL 30 MINUTES")))).alias("d")
            ).distinct().collect()
        }
        # Dates whose hours the watermark just closed.
        lo = (old_wm - WINDOW).date() if old_wm is not None else first
        touched.update(_dates(lo, (wm - WINDOW).date()))
        dates = sorted(d for d in touched if first <= d <= last)
        refresh_dates(spark, store, zone_list, dates, wm)

    return start_batches(raw_readings, handle, checkpoint, available_now, "hourly_truth")


def close_all_windows(spark: SparkSession, store: str, zone_list: DataFrame, start: str, end: str) -> None:
    """The feed has ended: emit every remaining hour of the period (also hours without readings)."""
    first, last = dt.date.fromisoformat(start), dt.date.fromisoformat(end)
    wm = _watermark(spark, store)
    done = set()
    if path_exists(spark, f"{store}/truth"):
        done = {r.valid_date for r in spark.read.parquet(f"{store}/truth").select("valid_date").distinct().collect()}
    open_from = (wm - WINDOW).date() if wm is not None else first
    dates = [d for d in _dates(first, last) if d not in done or d >= open_from]
    refresh_dates(spark, store, zone_list, dates, None)


def read_truth(spark: SparkSession, store: str) -> DataFrame:
    cols = ["valid_ts_utc", "zone", "c_region", "icao", "tmpf_observed", "obs_minute_offset", "n_obs_in_window", "source"]
    return spark.read.parquet(f"{store}/truth").select(*cols)
