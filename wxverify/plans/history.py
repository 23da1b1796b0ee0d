"""History reports: what was forecast, how it changed, and how healthy the feed is."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wxverify.operators import history as ops
from wxverify.plans import defaults, inputs


def history_scan(spark: SparkSession, root: str) -> DataFrame:
    """Every stored snapshot row, typed and matched by name; NaN measures read as NULL."""
    return inputs.history(spark, root)


def latest_forecast(spark: SparkSession, root: str) -> DataFrame:
    """All rows of each location's newest snapshot."""
    return ops.latest_forecast(inputs.history(spark, root))


def revised_hours(spark: SparkSession, root: str) -> DataFrame:
    """Rows of target hours predicted by at least two snapshots of the same location."""
    return ops.revised_hours(inputs.history(spark, root))


def drift_vs_latest(spark: SparkSession, root: str) -> DataFrame:
    """Each snapshot's temperature against the newest prediction of the same hour."""
    return ops.drift_vs_latest(inputs.history(spark, root))


def drift_by_lead(spark: SparkSession, root: str) -> DataFrame:
    """Drift from the final prediction per location and lead bucket."""
    return ops.drift_by_lead(inputs.history(spark, root))


def forecast_drift(spark: SparkSession, root: str, target_utc: str = defaults.DRIFT_TARGET) -> DataFrame:
    """Every issued forecast for one target hour, in issue order."""
    return ops.forecast_drift(inputs.history(spark, root), target_utc)


def snapshot_catalog(spark: SparkSession, root: str) -> DataFrame:
    """Rows, forecast horizon and temperature range per snapshot and location."""
    return ops.snapshot_catalog(inputs.history(spark, root))


def zone_summary(spark: SparkSession, root: str) -> DataFrame:
    """Snapshot count, first and last issue time and coordinates per location."""
    return ops.zone_summary(inputs.history(spark, root))


def global_summary(spark: SparkSession, root: str, preferred_zone: str = defaults.DEFAULT_ZONE) -> DataFrame:
    """One-row overview of the history: snapshot and zone counts, time range, zone list, default zone."""
    return ops.global_summary(inputs.history(spark, root), preferred_zone)


def forecast_trajectories(spark: SparkSession, root: str) -> DataFrame:
    """Temperature and precipitation curve of every snapshot, ordered for trajectory charts."""
    return ops.forecast_trajectories(inputs.history(spark, root))


def current_conditions(spark: SparkSession, root: str) -> DataFrame:
    """Headline per location: the five measures of the earliest hour of its newest snapshot."""
    return ops.current_conditions(inputs.history(spark, root))


def forecast_stability(spark: SparkSession, root: str) -> DataFrame:
    """Disagreement between snapshots per location and target hour predicted at least twice."""
    return ops.forecast_stability(inputs.history(spark, root))


def stability_by_leadtime(spark: SparkSession, root: str) -> DataFrame:
    """Mean forecast disagreement per location and six-hour band of longest lead."""
    return ops.stability_by_leadtime(ops.forecast_stability(inputs.history(spark, root)))


def snapshot_cadence(spark: SparkSession, root: str) -> DataFrame:
    """Gaps in minutes between consecutive snapshots per location, and their median and maximum."""
    return ops.snapshot_cadence(inputs.history(spark, root))


def location_audit(spark: SparkSession, root: str) -> DataFrame:
    """Rows stored per location name, flagging names missing from the zone list; largest first."""
    return ops.location_audit(inputs.history(spark, root), inputs.zone_list(spark, root))


def feed_freshness(
    spark: SparkSession,
    root: str,
    as_of_utc: str = defaults.FRESHNESS_AS_OF,
    limit_min: int = defaults.FRESHNESS_LIMIT_MIN,
) -> DataFrame:
    """Age of each configured zone's newest snapshot at a given moment, flagging stale feeds."""
    return ops.feed_freshness(inputs.history(spark, root), inputs.zone_list(spark, root), as_of_utc, limit_min)


def duplicate_snapshot_audit(spark: SparkSession, root: str) -> DataFrame:
    """Snapshots whose rows were stored more than once (repeated appends)."""
    return ops.duplicate_snapshot_audit(inputs.history(spark, root))


def approx_zone_activity(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct snapshots and target hours per location (HyperLogLog, ~1% error)."""
    return ops.zone_activity_estimate(inputs.history(spark, root))
