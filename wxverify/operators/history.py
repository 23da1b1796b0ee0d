"""Views over the forecast history: newest outlooks, revisions, drift, stability and cadence.

Skew: one location can hold a large share of all rows, so no view groups
a whole location into one task.  Per-location results come from algebraic
aggregates (partial aggregation before the shuffle); row-level views key on
(location, target hour) or (location, snapshot), which spread a hot
location over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wxverify.functions.numbers import round_half_away
from wxverify.functions.timeparts import bucket_label, lead_hours
from wxverify.sources.history import HISTORY_KEY, distinct_hours, without_repeats

PAIR = ("location_name", "valid_ts_utc")


def newest_snapshots(history: DataFrame) -> DataFrame:
    """(location_name, snapshot_ts_utc) of each location's newest snapshot (one small row per location)."""
    return history.groupBy("location_name").agg(F.max("snapshot_ts_utc").alias("snapshot_ts_utc"))


def latest_forecast(history: DataFrame) -> DataFrame:
    """Every row of each location's newest snapshot (not the newest value per target hour)."""
    rows = history.join(newest_snapshots(history), ["location_name", "snapshot_ts_utc"], "left_semi")
    rows = rows.dropDuplicates(list(HISTORY_KEY))
    return rows.select(
        "location_name",
        "snapshot_ts_utc",
        "valid_ts_utc",
        "hour_offset",
        "temp_f",
        "precip_prob_pct",
        "cloud_cover_pct",
        round_half_away("wind_speed_mph", 1).alias("wind_mph"),
        "wind_dir_deg",
    )


def current_conditions(history: DataFrame) -> DataFrame:
    """Five measures of the earliest target hour of each location's newest snapshot."""
    rows = history.join(newest_snapshots(history), ["location_name", "snapshot_ts_utc"], "left_semi")
    measures = ("temp_f", "precip_prob_pct", "cloud_cover_pct", "wind_speed_mph", "wind_dir_deg")
    first = rows.groupBy("location_name").agg(
        F.min_by(F.struct("snapshot_ts_utc", "valid_ts_utc", *measures), "valid_ts_utc").alias("r")
    )
    return first.select("location_name", *[F.col(f"r.{c}").alias(c) for c in ("snapshot_ts_utc", "valid_ts_utc", *measures)])


def _pair_window() -> Window:
    return Window.partitionBy(*PAIR)


def revised_rows(history: DataFrame, distinct: bool = False) -> DataFrame:
    """Distinct history rows of target hours that two or more snapshots of the location predicted.

    Adds ``latest_temp_f`` (temperature of the pair's newest snapshot, even
    when NULL) and ``newest`` (whether the row is that snapshot).  The only
    shuffle of all rows is that of the per-pair window.  ``distinct=True``, here
    and below, says that ``history`` is already free of repeats.
    """
    w = _pair_window()
    h = history if distinct else without_repeats(history)
    h = h.select(
        "*",
        F.min("snapshot_ts_utc").over(w).alias("_first"),
        F.max("snapshot_ts_utc").over(w).alias("_last"),
        F.max_by("temp_f", "snapshot_ts_utc").over(w).alias("latest_temp_f"),
    )
    return h.filter(F.col("_first") != F.col("_last")).withColumn(
        "newest", F.col("snapshot_ts_utc") == F.col("_last")
    ).drop("_first", "_last")


def revised_hours(history: DataFrame) -> DataFrame:
    return revised_rows(history).select("location_name", "valid_ts_utc", "snapshot_ts_utc", "temp_f")


def drift_vs_latest(history: DataFrame, distinct: bool = False) -> DataFrame:
    """Each snapshot's temperature minus the newest prediction of the same target hour."""
    r = revised_rows(history, distinct)
    return r.select(
        "location_name",
        "valid_ts_utc",
        "snapshot_ts_utc",
        "hour_offset",
        "temp_f",
        "latest_temp_f",
        (F.col("temp_f") - F.col("latest_temp_f")).alias("drift_f"),
    )


def drift_by_lead(history: DataFrame) -> DataFrame:
    """Mean and largest drift from the final prediction per location and lead bucket."""
    r = revised_rows(history).filter(~F.col("newest"))
    r = r.withColumn("drift_f", F.col("temp_f") - F.col("latest_temp_f")).filter(F.col("drift_f").isNotNull())
    r = r.withColumn("bucket", bucket_label(lead_hours(F.col("valid_ts_utc"), F.col("snapshot_ts_utc"))))
    return (
        r.filter(F.col("bucket").isNotNull())
        .groupBy("location_name", "bucket")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.avg("drift_f").alias("mean_drift"),
            F.avg(F.abs("drift_f")).alias("mean_abs_drift"),
            F.max(F.abs("drift_f")).alias("max_abs_drift"),
        )
    )


def forecast_drift(history: DataFrame, target_utc: str) -> DataFrame:
    """Every issued forecast for one target hour, per location, in issue order."""
    t = F.to_timestamp(F.lit(target_utc))
    rows = history.filter(F.col("valid_ts_utc") == t).dropDuplicates(list(HISTORY_KEY))
    return rows.select(
        "location_name",
        "snapshot_ts_utc",
        "hour_offset",
        "temp_f",
        "precip_prob_pct",
        "cloud_cover_pct",
        round_half_away("wind_speed_mph", 1).alias("wind_mph"),
    ).orderBy("location_name", "snapshot_ts_utc")


def forecast_stability(history: DataFrame, distinct: bool = False) -> DataFrame:
    """Disagreement between snapshots per location and target hour predicted at least twice."""
    h = history if distinct else without_repeats(history)
    agg = h.groupBy(*PAIR).agg(
        F.max("hour_offset").alias("max_leadtime"),
        (F.max("temp_f") - F.min("temp_f")).alias("temp_spread"),
        (F.max("precip_prob_pct") - F.min("precip_prob_pct")).alias("precip_spread"),
        (F.max("wind_speed_mph") - F.min("wind_speed_mph")).alias("wind_spread"),
        F.stddev_samp("temp_f").alias("temp_std"),
        F.count(F.lit(1)).alias("n_snaps"),
    )
    return agg.filter(F.col("n_snaps") >= 2)


def stability_by_leadtime(stability: DataFrame, width: int = 6) -> DataFrame:
    """Mean spreads per location and band of longest lead (``floor(max_lead / width) * width``)."""
    s = stability.filter(F.col("max_leadtime") >= 0).withColumn(
        "leadtime_bucket", (F.floor(F.col("max_leadtime") / width) * width).cast("int")
    )
    return s.groupBy("location_name", "leadtime_bucket").agg(
        F.avg("temp_spread").alias("avg_temp_spread"),
        F.avg("precip_spread").alias("avg_precip_spread"),
        F.avg("wind_spread").alias("avg_wind_spread"),
        F.count(F.lit(1)).alias("n"),
    )


def snapshot_catalog(history: DataFrame) -> DataFrame:
    """Rows, horizon and temperature range per snapshot and location (repeats once)."""
    return history.groupBy("snapshot_ts_utc", "location_name").agg(
        distinct_hours().alias("rows"),
        F.min("valid_ts_utc").alias("horizon_start"),
        F.max("valid_ts_utc").alias("horizon_end"),
        F.min("temp_f").alias("min_temp_f"),
        F.max("temp_f").alias("max_temp_f"),
    )


def zone_summary(history: DataFrame) -> DataFrame:
    """Snapshot count, first and last issue, and coordinates per location."""
    return history.groupBy("location_name").agg(
        F.count_distinct("snapshot_ts_utc").alias("n_snapshots"),
        F.min("snapshot_ts_utc").alias("first_snap"),
        F.max("snapshot_ts_utc").alias("last_snap"),
        F.min("lat").alias("lat"),
        F.min("lon").alias("lon"),
    )


def global_summary(history: DataFrame, preferred_zone: str) -> DataFrame:
    """One-row overview: distinct issue times, zones, time range, sorted zone list, default zone."""
    # The zone list is bounded by the number of locations, not by the history.
    out = history.agg(
        F.count_distinct("snapshot_ts_utc").alias("n_snapshots_total"),
        F.count_distinct("location_name").alias("n_zones"),
        F.min("snapshot_ts_utc").alias("first_snap"),
        F.max("snapshot_ts_utc").alias("last_snap"),
        F.sort_array(F.collect_set("location_name")).alias("zones"),
    )
    return out.select(
        "n_snapshots_total",
        "n_zones",
        "first_snap",
        "last_snap",
        F.coalesce(F.col("zones"), F.array().cast("array<string>")).alias("zones"),
        F.when(F.array_contains("zones", preferred_zone), F.lit(preferred_zone))
        .otherwise(F.get(F.col("zones"), 0))
        .alias("default_zone"),
    )


def forecast_trajectories(history: DataFrame, distinct: bool = False, ordered: bool = True) -> DataFrame:
    """Temperature and precipitation curve of every snapshot, ordered by location, issue, target.

    ``ordered=False`` leaves the rows as they come, for callers that put each curve in order themselves.
    """
    h = history if distinct else without_repeats(history)
    h = h.select("location_name", "snapshot_ts_utc", "valid_ts_utc", "temp_f", "precip_prob_pct")
    return h.orderBy("location_name", "snapshot_ts_utc", "valid_ts_utc") if ordered else h


def snapshot_cadence(history: DataFrame) -> DataFrame:
    """Gaps in minutes between consecutive snapshots per location, and their median.

    Consecutive pairs are found inside (location, UTC day) partitions; the
    first snapshot of a day is linked to the last one of the location's
    previous day with snapshots through a per-day summary (one row per
    location-day).  No task holds a whole location.
    """
    snaps = history.select("location_name", "snapshot_ts_utc").distinct()
    snaps = snaps.withColumn("day", F.to_date("snapshot_ts_utc"))
    minute = F.unix_seconds(F.date_trunc("minute", F.col("snapshot_ts_utc"))) / 60
    in_day = Window.partitionBy("location_name", "day").orderBy("snapshot_ts_utc")
    snaps = snaps.withColumn("m", minute.cast("long")).withColumn("prev_m", F.lag("m").over(in_day))
    days = snaps.groupBy("location_name", "day").agg(F.max("m").alias("last_m"))
    by_day = Window.partitionBy("location_name").orderBy("day")
    # One row per location-day: bounded by the calendar, not by the polling rate.
    days = days.withColumn("prev_day_last_m", F.lag("last_m").over(by_day)).select(
        "location_name", "day", "prev_day_last_m"
    )
    linked = snaps.join(days, ["location_name", "day"], "inner").withColumn(
        "gap", F.col("m") - F.coalesce(F.col("prev_m"), F.col("prev_day_last_m"))
    )
    return linked.groupBy("location_name").agg(
        F.count(F.lit(1)).alias("n_snapshots"),
        F.count("gap").alias("n_gaps"),
        F.median("gap").cast("double").alias("median_gap_min"),
        F.max("gap").cast("long").alias("max_gap_min"),
    )


def location_audit(history: DataFrame, zone_list: DataFrame) -> DataFrame:
    """Stored rows per location name, flagging names not in the zone list; largest first."""
    counts = history.groupBy("location_name").agg(F.count(F.lit(1)).alias("rows"))
    names = zone_list.select(F.col("zone").alias("location_name"), F.lit(True).alias("in_zones")).distinct()
    out = counts.join(names, "location_name", "left").select(
        "location_name", "rows", F.coalesce(F.col("in_zones"), F.lit(False)).alias("in_zones")
    )
    return out.orderBy(F.col("rows").desc(), "location_name")


def feed_freshness(history: DataFrame, zone_list: DataFrame, as_of_utc: str, limit_min: int) -> DataFrame:
    """Age in minutes of each configured zone's newest snapshot at ``as_of``; stale past ``limit_min``."""
    as_of = F.to_timestamp(F.lit(as_of_utc))
    newest = (
        history.filter(F.col("snapshot_ts_utc") <= as_of)
        .groupBy("location_name")
        .agg(F.max("snapshot_ts_utc").alias("newest_snapshot"))
    )
    z = zone_list.select("zone").distinct()
    out = z.join(newest, z["zone"] == newest["location_name"], "left")
    age = F.floor((F.unix_seconds(as_of) - F.unix_seconds(F.col("newest_snapshot"))) / 60).cast("long")
    return out.select(
        "zone",
        "newest_snapshot",
        age.alias("age_min"),
        F.coalesce(age > limit_min, F.lit(True)).alias("stale"),
    )


def duplicate_snapshot_audit(history: DataFrame) -> DataFrame:
    """Snapshots whose rows were stored more than once."""
    g = history.groupBy("location_name", "snapshot_ts_utc").agg(
        F.count(F.lit(1)).alias("stored_rows"), distinct_hours().alias("distinct_hours")
    )
    return g.filter(F.col("stored_rows") > F.col("distinct_hours"))


def zone_activity_estimate(history: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Stored rows and HyperLogLog estimates of distinct snapshots and target hours per location."""
    return history.groupBy("location_name").agg(
        F.count(F.lit(1)).alias("rows"),
        F.approx_count_distinct("snapshot_ts_utc", rsd).cast("double").alias("snapshots_approx"),
        F.approx_count_distinct("valid_ts_utc", rsd).cast("double").alias("hours_approx"),
    )
