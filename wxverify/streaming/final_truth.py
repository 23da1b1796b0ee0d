"""Hourly truth that is published once and never changes, after a fixed wait for late readings.

Spark keeps the readings of open hours as event-time state and drops it when an hour closes.  So the state holds one
wait's worth of readings, however long the stream runs.  An hour closes when the newest reading of any station is more
than the wait past the end of the hour's window; readings that arrive later are too late for it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from wxverify.operators.truth import WINDOW_MIN
from wxverify.sources import observations
from wxverify.sources.zones import station_lookup

FINAL_TRUTH = "zone string, valid_ts_utc timestamp, tmpf_observed double, obs_minute_offset long, n_obs_in_window long"


def final_truth(raw_readings: DataFrame, zone_list: DataFrame, wait_hours: int = 24) -> DataFrame:
    """One row per zone and closed hour with a reading in time, from a stream of raw station readings."""
    readings = observations.parse_observations(raw_readings)[0].withWatermark("ts", f"{wait_hours} hours")
    # Readings are on whole minutes.  A window is a minute longer than an hour, as half past serves both neighbours.
    around = F.window("ts", f"{2 * WINDOW_MIN + 1} minutes", "60 minutes", f"{60 - WINDOW_MIN} minutes")
    hour = F.col("around.start") + F.make_dt_interval(mins=F.lit(WINDOW_MIN))
    served = readings.select("station", "ts", "tmpf", around.alias("around")).where(F.to_date("ts") == F.to_date(hour))
    held = served.groupBy("around", "station").agg(F.collect_set(F.struct("ts", "tmpf")).alias("seen"))
    minutes = lambda ts: ((F.unix_seconds(ts) - F.unix_seconds("valid_ts_utc")) / 60).cast("long")
    ranked = F.transform(
        F.filter("seen", lambda r: r["tmpf"].isNotNull()),
        lambda r: F.struct(F.abs(minutes(r["ts"])).alias("distance"), r["ts"].alias("ts"), r["tmpf"].alias("tmpf")),
    )
    found = held.withColumn("valid_ts_utc", hour).withColumn("best", F.array_min(ranked))
    return found.join(station_lookup(zone_list).select("station", "zone"), "station").select(
        "zone",
        "valid_ts_utc",
        F.col("best.tmpf").alias("tmpf_observed"),
        minutes(F.col("best.ts")).alias("obs_minute_offset"),
        F.size("seen").cast("long").alias("n_obs_in_window"),
    )


def start_final_truth(raw_readings: DataFrame, zone_list: DataFrame, store: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Append closed hours to ``store``; its file log names each batch's files once, also after a restart."""
    # With one stateful step, a batch can drop readings by the same newest time that closes the hours.
    raw_readings.sparkSession.conf.set("spark.sql.streaming.statefulOperator.allowMultiple", "false")
    writer = final_truth(raw_readings, zone_list).writeStream.outputMode("append").format("parquet").option("path", store)
    writer = writer.option("checkpointLocation", checkpoint).queryName("final_truth")
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")).start()


def read_final_truth(spark: SparkSession, store: str) -> DataFrame:
    return spark.read.schema(FINAL_TRUTH).parquet(store)
