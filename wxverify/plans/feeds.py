"""Reports and deliveries for choosing between the free and the paid forecast feed."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wxverify.functions.timeparts import bucket_label, lead_hours
from wxverify.operators import feeds, scoring
from wxverify.plans import defaults, inputs
from wxverify.plans.scoring import hourly_detail_store
from wxverify.session import scratch_path
from wxverify.sources import vendor
from wxverify.sources.sinks import path_exists
from wxverify.sources.tables import read_table


def _public(spark: SparkSession, root: str, zl: DataFrame) -> DataFrame:
    """Public forecasts with repeated appends, which drop out once few snapshots are left."""
    return scoring.public_forecasts(read_table(spark, root, "forecast_hourly"), zl, distinct=True)


def next_day_trial(
    spark: SparkSession, root: str, start: str = defaults.PERIOD_START, end: str = defaults.PERIOD_END
) -> DataFrame:
    """Both feeds' high and low for the next operating day, as known when schedulers commit, beside the observed ones."""
    zl = inputs.zone_list(spark, root)
    # The first UTC hours belong to the local date before, whose forecasts are those of one more day earlier.
    issued = (dt.date.fromisoformat(start) - dt.timedelta(days=2)).isoformat()
    lines = read_table(spark, root, "vendor_capture")
    return feeds.next_day_trial(_public(spark, root, zl), lines, zl, inputs.hourly_truth(spark, root, start, end, zl), issued, end)


def _replacement(spark: SparkSession, root: str, start: str, end: str) -> DataFrame:
    zl = inputs.zone_list(spark, root)
    return feeds.replacement_lines(_public(spark, root, zl), zl, start, end)


def replacement_feed(
    spark: SparkSession, root: str, start: str = defaults.PERIOD_START, end: str = defaults.PERIOD_END
) -> DataFrame:
    """The free forecasts as lines of the vendor's daily files, so that models built on those run on them unchanged."""
    return _replacement(spark, root, start, end).drop("snapshot_ts_utc")


def run_replacement_feed(
    spark: SparkSession, root: str, folder: str, start: str = defaults.PERIOD_START, end: str = defaults.PERIOD_END, user: str = "wxverify"
) -> list[str]:
    """Write one comma-separated file per date, such as ``2026-03-01.csv``, with the vendor's eight columns.

    Every file is complete before the first one appears in ``folder``.  A file that is there already is an error, so
    no delivery is ever replaced.  Returns the names of the files.
    """
    local = F.from_utc_timestamp("snapshot_ts_utc", vendor.VENDOR_TZ)
    weekend = F.dayofweek(F.to_date("d_temp", "M/d/yyyy")).isin(1, 7).cast("int")
    lines = _replacement(spark, root, start, end).select(
        "capture_file", F.col("d_temp").alias("D_TEMP"), F.col("h_temp").alias("H_TEMP"), F.col("q_temp").alias("Q_TEMP"), weekend.alias("F_WKND_HLDY"),
        F.date_format(local, "M/d/yyyy h:mm:ss a").alias("D_LST_UPD"), F.lit(user).alias("C_LST_UPD_USER_ID"),
        F.col("c_region").alias("C_REGION"), F.col("c_weather_source").alias("C_WEATHER_SOURCE"),
    )
    staged = scratch_path(spark, "replacement-feed")
    # A date has at most one snapshot per region, so its file is small; dates are written side by side.
    by_date = lines.repartition("capture_file").sortWithinPartitions("capture_file", "C_REGION", F.to_date("D_TEMP", "M/d/yyyy"), "H_TEMP")
    by_date.write.option("header", True).partitionBy("capture_file").csv(staged)
    path = spark._jvm.org.apache.hadoop.fs.Path
    files = path(staged).getFileSystem(spark._jsc.hadoopConfiguration())
    parts = {f.getPath().getParent().getName().split("=")[1]: f.getPath() for f in files.globStatus(path(f"{staged}/capture_file=*/part-*"))}
    taken = [name for name in sorted(parts) if path_exists(spark, f"{folder}/{name}")]
    if taken:
        raise FileExistsError(f"already delivered to {folder}: {', '.join(taken)}")
    target = path(folder).getFileSystem(spark._jsc.hadoopConfiguration())
    target.mkdirs(path(folder))
    for name, part in parts.items():
        spark._jvm.org.apache.hadoop.fs.FileUtil.copy(files, part, target, path(f"{folder}/{name}"), False, False, spark._jsc.hadoopConfiguration())
    return sorted(parts)


def vendor_refresh_skill(spark: SparkSession, root: str) -> DataFrame:
    """Whether the vendor's afternoon refresh is worth ingesting: its error against that of the morning forecast."""
    zl = inputs.zone_list(spark, root)
    return feeds.refresh_skill(read_table(spark, root, "vendor_capture"), zl, inputs.hourly_truth(spark, root, zl=zl))


def station_bias_check(spark: SparkSession, root: str) -> DataFrame:
    """Biased station or weak forecast: how far three independent series lie from each zone's readings."""
    zl = inputs.zone_list(spark, root)
    actuals = vendor.vendor_actuals(read_table(spark, root, "vendor_capture"), zl)
    forecasts = inputs.unified_forecasts(spark, root, zl, defaults.PERIOD_START, defaults.PERIOD_END)
    return feeds.station_bias(forecasts, actuals, zl, inputs.hourly_truth(spark, root, zl=zl))


def outlook_error_band(spark: SparkSession, root: str) -> DataFrame:
    """Each zone's newest forecast with the temperature range that past errors at such a lead time suggest."""
    forecasts = _public(spark, root, inputs.zone_list(spark, root))
    newest = forecasts.groupBy("zone").agg(F.max("snapshot_ts_utc").alias("snapshot_ts_utc"))
    bucket = bucket_label(lead_hours(F.col("valid_ts_utc"), F.col("snapshot_ts_utc")))
    outlook = forecasts.join(newest, ["zone", "snapshot_ts_utc"]).dropDuplicates(["zone", "valid_ts_utc"]).withColumn("bucket", bucket).where("bucket IS NOT NULL")
    past = hourly_detail_store(spark, root).where((F.col("source") == scoring.NOAA) & F.col("bucket").isNotNull())
    return feeds.outlook_band(outlook, feeds.error_band(past))
