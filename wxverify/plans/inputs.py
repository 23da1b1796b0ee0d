"""Shared inputs of the jobs, built lazily from the stored tables of a data root."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wxverify.operators import scoring, truth
from wxverify.plans import defaults
from wxverify.schemas import SCORE_DETAIL
from wxverify.session import use_utc
from wxverify.sources import observations, vendor, zones
from wxverify.sources.history import typed_history
from wxverify.sources.sinks import path_exists, read_scores
from wxverify.sources.tables import read_table

# Folders of a store that the scoring jobs write.
DETAIL = "hourly_detail"
SCORES_BY_BUCKET = "daily_by_bucket"


def zone_list(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned zone list with ``row_order`` and ``last_row`` (see ``sources.zones.clean_zones``)."""
    use_utc(spark)
    return zones.clean_zones(read_table(spark, root, "zones", with_row_order=True))[0]


def zone_rejects(spark: SparkSession, root: str) -> DataFrame:
    use_utc(spark)
    raw = read_table(spark, root, "zones", with_row_order=True)
    return zones.clean_zones(raw)[1]


def history(spark: SparkSession, root: str) -> DataFrame:
    """The stored history, typed, NaN measures as NULL, repeats kept."""
    use_utc(spark)
    return typed_history(read_table(spark, root, "forecast_hourly"))


def readings_raw(spark: SparkSession, root: str) -> DataFrame:
    """Parsed station readings, repeats kept."""
    use_utc(spark)
    return observations.parse_observations(read_table(spark, root, "station_obs"))[0]


def readings(spark: SparkSession, root: str) -> DataFrame:
    """Parsed station readings, identical readings once."""
    return observations.distinct_readings(readings_raw(spark, root))


def hourly_truth(
    spark: SparkSession,
    root: str,
    start: str = defaults.PERIOD_START,
    end: str = defaults.PERIOD_END,
    zl: DataFrame | None = None,
) -> DataFrame:
    zl = zone_list(spark, root) if zl is None else zl
    return truth.hourly_truth(readings(spark, root), zones.station_lookup(zl), start, end)


def vendor_forecasts(
    spark: SparkSession, root: str, zl: DataFrame | None = None, capture_days: list[str] | None = None
) -> DataFrame:
    """Vendor forecasts; ``capture_days`` (ISO dates) limits the read to those morning files."""
    use_utc(spark)
    zl = zone_list(spark, root) if zl is None else zl
    lines = read_table(spark, root, "vendor_capture")
    if capture_days is not None:
        lines = lines.filter(F.col("capture_file").isin([f"{d}.csv" for d in capture_days]))
    return vendor.vendor_forecasts(lines, zl)


def day_has_truth(spark: SparkSession, root: str, day: str, zl: DataFrame | None = None) -> bool:
    """Whether any hour of UTC ``day`` gets an observed temperature.

    Exactly when a configured station has a numeric reading on ``day`` that
    is not after 23:30: every such reading lies within 30 minutes of an hour
    of the same day, and no other reading does.  One pass, no shuffle.
    """
    zl = zone_list(spark, root) if zl is None else zl
    stations = zones.station_lookup(zl).select("station")
    r = readings_raw(spark, root).filter(
        (F.to_date("ts") == F.to_date(F.lit(day)))
        & F.col("tmpf").isNotNull()
        & ~((F.hour("ts") == 23) & (F.minute("ts") > 30))
    )
    return r.join(stations, "station", "left_semi").limit(1).count() > 0


def unified_forecasts(
    spark: SparkSession,
    root: str,
    zl: DataFrame | None = None,
    valid_from: str | None = None,
    valid_to: str | None = None,
    history: DataFrame | None = None,
) -> DataFrame:
    """Both sources' forecasts; a target date range, when given, is applied at the scan.

    ``history`` replaces the stored history table with a compacted copy
    (already free of repeats, so it is not de-duplicated again).
    """
    zl = zone_list(spark, root) if zl is None else zl
    if history is None:
        public = scoring.public_forecasts(read_table(spark, root, "forecast_hourly"), zl, valid_from, valid_to)
    else:
        public = scoring.public_forecasts(history, zl, valid_from, valid_to, distinct=True)
    vend = vendor_forecasts(spark, root, zl)
    if valid_from is not None:
        vend = vend.filter(F.to_date("valid_ts_utc") >= F.to_date(F.lit(valid_from)))
    if valid_to is not None:
        vend = vend.filter(F.to_date("valid_ts_utc") <= F.to_date(F.lit(valid_to)))
    return scoring.unified_forecasts(public, vend)


def score_detail(
    spark: SparkSession,
    root: str,
    start: str = defaults.PERIOD_START,
    end: str = defaults.PERIOD_END,
    zl: DataFrame | None = None,
    history: DataFrame | None = None,
) -> DataFrame:
    """Scored pairs over every date of the period that has truth.

    Where ``root`` is a store that the scoring jobs wrote, these are its stored pairs.
    """
    if path_exists(spark, f"{root}/{DETAIL}"):
        stored = spark.read.schema(SCORE_DETAIL).parquet(f"{root}/{DETAIL}")
        return stored.filter(F.col("asos_date").between(start, end)).select(*SCORE_DETAIL.fieldNames())
    zl = zone_list(spark, root) if zl is None else zl
    forecasts = unified_forecasts(spark, root, zl, start, end, history)
    return scoring.score_detail(forecasts, hourly_truth(spark, root, start, end, zl))


def bucketed_detail(
    spark: SparkSession,
    root: str,
    zl: DataFrame | None = None,
    start: str = defaults.PERIOD_START,
    end: str = defaults.PERIOD_END,
) -> DataFrame:
    return score_detail(spark, root, start, end, zl).filter(F.col("bucket").isNotNull())


def score_history(spark: SparkSession, root: str) -> DataFrame:
    """Stored daily scores: table ``score_history``, or what the scoring jobs wrote if ``root`` is their store."""
    use_utc(spark)
    if path_exists(spark, f"{root}/{SCORES_BY_BUCKET}"):
        return read_scores(spark, f"{root}/{SCORES_BY_BUCKET}")
    return read_table(spark, root, "score_history")
