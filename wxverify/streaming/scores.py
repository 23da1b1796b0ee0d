"""Continuous re-scoring: days touched by new or late readings are scored again and merged.

Readings of each micro-batch are stored under ``store/readings`` (a replay
overwrites its own part).  Every UTC day of the period on which a batch
reading falls is re-scored from all readings seen so far and merged into
``store/scores`` by key, rewriting only those days.  Replaying a batch
recomputes the same rows, so it changes nothing.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from wxverify.operators import scoring
from wxverify.operators import truth as truth_ops
from wxverify.sources import observations
from wxverify.sources.sinks import read_scores, stage, staged_replace_partitions, upsert_scores
from wxverify.sources.zones import station_lookup
from wxverify.streaming.common import path_exists, read_readings, start_batches, write_readings


def seed_scores(spark: SparkSession, stored: DataFrame, store: str) -> None:
    """Start the stream's score table from an existing one (once; later calls do nothing)."""
    if not path_exists(spark, f"{store}/scores"):
        staged_replace_partitions(stored, f"{store}/scores", "asos_date", ("zone", "source", "bucket"))


def start_score_upsert(
    raw_readings: DataFrame,
    forecasts: DataFrame,
    zone_list: DataFrame,
    store: str,
    checkpoint: str,
    start: str,
    end: str,
    available_now: bool = True,
) -> StreamingQuery:
    """Re-score the target days each batch of raw readings touches; ``forecasts`` is the unified feed."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        parsed, _ = observations.parse_observations(batch)
        mine = write_readings(parsed, f"{store}/readings", batch_id)
        days = sorted(
            r.d
            for r in mine.select(F.date_format(F.to_date("ts"), "yyyy-MM-dd").alias("d")).distinct().collect()
            if start <= r.d <= end
        )
        if not days:
            return
        first, last = dt.date.fromisoformat(days[0]), dt.date.fromisoformat(days[-1])
        readings = observations.distinct_readings(read_readings(spark, f"{store}/readings", first, last))
        truth = truth_ops.hourly_truth(readings, station_lookup(zone_list), days[0], days[-1])
        truth = truth.filter(F.date_format(F.to_date("valid_ts_utc"), "yyyy-MM-dd").isin(days))
        # A literal range first, so the history scan prunes by target hour; then the exact days.
        in_range = (F.col("valid_ts_utc") >= F.lit(dt.datetime.combine(first, dt.time()))) & (
            F.col("valid_ts_utc") < F.lit(dt.datetime.combine(last + dt.timedelta(days=1), dt.time()))
        )
        day_forecasts = forecasts.filter(in_range).filter(
            F.date_format(F.to_date("valid_ts_utc"), "yyyy-MM-dd").isin(days)
        )
        # Spark knows the size of a stored table.  So it copies truth to the forecasts if one of them is small, and never the reverse.
        buckets = scoring.score_by_bucket(scoring.score_detail(day_forecasts, stage(truth, "batch-truth")))
        upsert_scores(spark, f"{store}/scores", buckets)

    return start_batches(raw_readings, handle, checkpoint, available_now, "score_upsert")


def read_stream_scores(spark: SparkSession, store: str) -> DataFrame:
    return read_scores(spark, f"{store}/scores")
