"""Scoring: pair forecasts with observed truth and aggregate error per lead bucket."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wxverify.functions.timeparts import BUCKETS, bucket_label, iso_date, lead_hours
from wxverify.functions.numbers import nan_to_null
from wxverify.sources.history import without_repeats

NOAA = "noaa"
VENDOR = "vendor"
UNIFIED_COLUMNS = ("snapshot_ts_utc", "valid_ts_utc", "zone", "forecast_tmpf", "source")


def public_forecasts(
    history: DataFrame,
    zone_list: DataFrame,
    valid_from: str | None = None,
    valid_to: str | None = None,
    distinct: bool = False,
) -> DataFrame:
    """Public-feed forecasts of configured zones (exact name match) with a temperature.

    Repeated appends count once; NaN temperatures are missing.  Copies are
    identical, so rows are filtered (temperature, zone, optional UTC target
    date range ``valid_from``..``valid_to``) before repeats are looked for,
    and the date range reaches the Parquet scan as a pushed filter.
    ``distinct=True`` says the history is already free of repeats (a compacted
    copy), which saves looking for them.
    """
    h = history.select(
        "location_name", "snapshot_ts_utc", "valid_ts_utc", nan_to_null("temp_f").alias("temp_f")
    ).filter(F.col("temp_f").isNotNull())
    if valid_from is not None:
        h = h.filter(F.col("valid_ts_utc") >= F.to_timestamp(F.lit(valid_from)))
    if valid_to is not None:
        h = h.filter(F.col("valid_ts_utc") < F.to_timestamp(F.lit(valid_to)) + F.expr("INTERVAL 1 DAY"))
    h = h.join(zone_list.select(F.col("zone").alias("location_name")), "location_name", "left_semi")
    if not distinct:
        h = without_repeats(h)
    return h.select(
        "snapshot_ts_utc",
        "valid_ts_utc",
        F.col("location_name").alias("zone"),
        F.col("temp_f").alias("forecast_tmpf"),
        F.lit(NOAA).alias("source"),
    )


def forecast_window(
    history: DataFrame, zone_list: DataFrame, day: str, days_before: int = 8, days_after: int = 1
) -> DataFrame:
    """Public-feed forecasts of one target UTC day, from snapshot days D-8..D+1.

    The bounds are literal timestamps so Parquet statistics and partition
    pruning on the snapshot date apply.
    """
    d0 = F.to_timestamp(F.lit(day))
    snap_lo = d0 - F.make_dt_interval(F.lit(days_before))
    snap_hi = d0 + F.make_dt_interval(F.lit(days_after + 1))
    window = history.filter(
        (F.col("snapshot_ts_utc") >= snap_lo)
        & (F.col("snapshot_ts_utc") < snap_hi)
        & (F.col("valid_ts_utc") >= d0)
        & (F.col("valid_ts_utc") < d0 + F.expr("INTERVAL 1 DAY"))
    )
    return public_forecasts(window, zone_list)


def unified_forecasts(*feeds: DataFrame) -> DataFrame:
    """Union all of source-tagged forecast feeds (any may be empty), no de-duplication."""
    out = None
    for f in feeds:
        f = f.select(*UNIFIED_COLUMNS)
        out = f if out is None else out.unionByName(f)
    return out


def score_detail(forecasts: DataFrame, truth: DataFrame) -> DataFrame:
    """One row per forecast that meets a non-NULL observation of its zone and target hour.

    Inner equi-join on (zone, valid_ts_utc), many forecasts to one truth row;
    runtime re-planning picks a broadcast or a skew-split sort-merge join.
    Rows whose lead falls outside every bucket keep a NULL bucket.
    """
    obs = truth.filter(F.col("tmpf_observed").isNotNull()).select(
        "zone", "valid_ts_utc", "tmpf_observed"
    )
    j = forecasts.join(obs, ["zone", "valid_ts_utc"], "inner")
    lead = lead_hours(F.col("valid_ts_utc"), F.col("snapshot_ts_utc"))
    err = F.col("forecast_tmpf") - F.col("tmpf_observed")
    return j.select(
        iso_date(F.col("valid_ts_utc")).alias("asos_date"),
        "valid_ts_utc",
        "zone",
        "source",
        "snapshot_ts_utc",
        lead.alias("leadtime_h"),
        bucket_label(lead).alias("bucket"),
        "forecast_tmpf",
        "tmpf_observed",
        err.alias("error"),
        F.abs(err).alias("abs_error"),
    )


def error_metrics(error: str = "error") -> list:
    """n, MAE, bias, RMSE and largest absolute error (all algebraic: map-side partial aggregation)."""
    e = F.col(error)
    return [
        F.count(F.lit(1)).alias("n"),
        F.avg(F.abs(e)).alias("mae"),
        F.avg(e).alias("bias"),
        F.sqrt(F.avg(e * e)).alias("rmse"),
        F.max(F.abs(e)).alias("max_abs_error"),
    ]


def score_by_bucket(detail: DataFrame) -> DataFrame:
    """Per date, zone, source and non-NULL bucket: n, mae, bias, rmse, max_abs_error."""
    return (
        detail.filter(F.col("bucket").isNotNull())
        .groupBy("asos_date", "zone", "source", "bucket")
        .agg(*error_metrics())
    )


__all__ = [
    "BUCKETS",
    "error_metrics",
    "forecast_window",
    "public_forecasts",
    "score_by_bucket",
    "score_detail",
    "unified_forecasts",
]
