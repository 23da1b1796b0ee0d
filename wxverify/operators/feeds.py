"""Comparisons of the forecast feeds that help to decide which of them to use, and for what."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wxverify.functions.units import celsius_to_fahrenheit
from wxverify.operators.scoring import NOAA, VENDOR, score_detail
from wxverify.sources.sinks import stage
from wxverify.sources.vendor import EXPORT_FILE, FORECAST_CODE, ISSUE_HOUR_UTC, VENDOR_TZ, placed_lines, vendor_rows
from wxverify.sources.zones import region_lookup

#: Source label of the vendor's observed actuals where they stand beside forecasts.
ACTUALS = "actuals"


def outlook_on(forecasts: DataFrame, start: str, end: str) -> DataFrame:
    """For each date ``issue_date`` from ``start`` to ``end``: the zone's newest snapshot at or before 14:00 UTC.

    A snapshot is first offered to the date that it comes in time for and then carried forward, so the window holds
    one row per zone and date however many snapshots there are.  Repeated appends count once; they are dropped only
    after the choice, which spares a shuffle of all ``forecasts``.
    """
    due = F.to_date(F.col("snapshot_ts_utc") + F.make_dt_interval(hours=F.lit(24 - ISSUE_HOUR_UTC)) - F.expr("INTERVAL 1 MICROSECOND"))
    first, last = F.to_date(F.lit(start)), F.to_date(F.lit(end))
    newest = forecasts.groupBy("zone", F.greatest(due, first).alias("issue_date")).agg(F.max("snapshot_ts_utc").alias("newest"))
    newest = newest.where(F.col("issue_date") <= last)
    dates = newest.select("zone").distinct().withColumn("issue_date", F.explode(F.sequence(first, last)))
    so_far = F.last("newest", ignorenulls=True).over(Window.partitionBy("zone").orderBy("issue_date"))
    chosen = dates.join(newest, ["zone", "issue_date"], "left").select("zone", "issue_date", so_far.alias("snapshot_ts_utc"))
    # Spark knows the size of a stored table, so it sends a small one to the forecasts instead of shuffling them.
    return forecasts.join(stage(chosen, "chosen-snapshots"), ["zone", "snapshot_ts_utc"]).dropDuplicates(["zone", "issue_date", "valid_ts_utc"])


def operating_day(valid: Column, tz: str = VENDOR_TZ) -> Column:
    """Local date of the hour that ends at ``valid``, so midnight belongs to the date before."""
    return F.to_date(F.from_utc_timestamp(valid - F.expr("INTERVAL 1 SECOND"), tz))


def next_day_trial(public: DataFrame, lines: DataFrame, zone_list: DataFrame, truth: DataFrame, start: str, end: str) -> DataFrame:
    """Observed and forecast high and low of each zone and operating day, as both feeds stood on the day before.

    Only hours count that both feeds forecast and that have an observed temperature.
    """
    before = F.date_sub(operating_day(F.col("valid_ts_utc")), 1)
    free = outlook_on(public, start, end).where(F.col("issue_date") == before).select("zone", "valid_ts_utc", F.col("forecast_tmpf").alias("noaa"))
    paid = vendor_rows(lines, zone_list, FORECAST_CODE).where(F.col("capture_date") == before)
    paid = paid.groupBy("zone", "valid_ts_utc").agg(F.avg(celsius_to_fahrenheit(F.col("value"))).alias("vendor"))
    seen = truth.where("tmpf_observed IS NOT NULL").select("zone", "valid_ts_utc", F.col("tmpf_observed").alias("observed"))
    hours = seen.join(paid, ["zone", "valid_ts_utc"]).join(free, ["zone", "valid_ts_utc"])
    extremes = [f(c).alias(f"{c}_{name}") for c in ("observed", "noaa", "vendor") for name, f in (("high", F.max), ("low", F.min))]
    return hours.groupBy("zone", operating_day(F.col("valid_ts_utc")).alias("operating_day")).agg(F.count(F.lit(1)).alias("hours"), *extremes)


def replacement_lines(public: DataFrame, zone_list: DataFrame, start: str, end: str, tz: str = VENDOR_TZ) -> DataFrame:
    """The public feed as lines of the vendor's daily files: local date and hour ending, °C, one file per date.

    ``snapshot_ts_utc`` tells when the forecast was issued.
    """
    regions = region_lookup(zone_list).where("c_region IS NOT NULL")
    rows = outlook_on(public.join(regions, "zone"), start, end)
    local = F.from_utc_timestamp("valid_ts_utc", tz)
    return rows.select(
        F.date_format("issue_date", "yyyy-MM-dd'.csv'").alias("capture_file"),
        F.col("c_region").cast("long").alias("c_region"),
        F.date_format(operating_day(F.col("valid_ts_utc"), tz), "M/d/yyyy").alias("d_temp"),
        F.when(F.hour(local) == 0, 24).otherwise(F.hour(local)).alias("h_temp"),
        ((F.col("forecast_tmpf") - 32) * 5 / 9).alias("q_temp"),
        F.lit(FORECAST_CODE).alias("c_weather_source"),
        "snapshot_ts_utc",
    )


def refresh_skill(lines: DataFrame, zone_list: DataFrame, truth: DataFrame) -> DataFrame:
    """Error per zone of the vendor's morning and afternoon forecasts of the same hours of the next UTC date."""
    files = lines.where(F.col("capture_file").rlike(EXPORT_FILE) & (F.col("c_weather_source") == FORECAST_CODE))
    placed = placed_lines(files, zone_list, carry=("capture_file",))
    day = F.try_to_date(F.substring("capture_file", 1, 10), "yyyy-MM-dd")
    ahead = placed.withColumn("capture_date", day).where(F.to_date("valid_ts_utc") == F.date_add("capture_date", 1))
    late, value = F.col("capture_file").endswith("_pm.csv"), celsius_to_fahrenheit(F.col("value"))
    both = ahead.groupBy("zone", "valid_ts_utc").agg(F.avg(F.when(~late, value)).alias("am"), F.avg(F.when(late, value)).alias("pm"))
    pairs = both.where("am IS NOT NULL AND pm IS NOT NULL").join(truth.where("tmpf_observed IS NOT NULL"), ["zone", "valid_ts_utc"])
    off = lambda c: F.avg(F.abs(F.col(c) - F.col("tmpf_observed")))
    out = pairs.groupBy("zone").agg(F.count(F.lit(1)).alias("n"), off("am").alias("mae_am"), off("pm").alias("mae_pm"))
    return out.withColumn("gain", F.col("mae_am") - F.col("mae_pm"))


def station_bias(forecasts: DataFrame, actuals: DataFrame, zone_list: DataFrame, truth: DataFrame) -> DataFrame:
    """Mean difference of three independent series from each zone's readings, and what all three have in common.

    The vendor's ``actuals`` meet the readings in the same join as both feeds' ``forecasts``.
    """
    observed = actuals.select(
        F.lit(None).cast("timestamp").alias("snapshot_ts_utc"), "valid_ts_utc", "zone", F.col("actual_tmpf").alias("forecast_tmpf"), F.lit(ACTUALS).alias("source")
    )
    pairs = score_detail(forecasts.unionByName(observed), truth).where((F.col("source") == ACTUALS) | F.col("bucket").isNotNull())
    columns = []
    for source, n, mean in ((ACTUALS, "n_actuals", "actuals_diff"), (NOAA, "n_noaa", "noaa_bias"), (VENDOR, "n_vendor", "vendor_bias")):
        error = F.when(F.col("source") == source, F.col("error"))
        columns += [F.count(error).alias(n), F.avg(error).alias(mean)]
    told = zone_list.select("zone").join(pairs.groupBy("zone").agg(*columns), "zone", "left").fillna(0, ["n_actuals", "n_noaa", "n_vendor"])
    means = ("actuals_diff", "noaa_bias", "vendor_bias")
    low, high = F.least(*means), F.greatest(*means)
    known = F.col(means[0]).isNotNull() & F.col(means[1]).isNotNull() & F.col(means[2]).isNotNull()
    return told.withColumn("shared_bias", F.when(known, F.when(low > 0, low).when(high < 0, high).otherwise(0.0)))


def error_band(pairs: DataFrame) -> DataFrame:
    """Number of past errors per zone and bucket, and the errors at a tenth and at nine tenths of them.

    Equal errors are counted before anything is put in order, so a much-scored zone takes one row per distinct error.
    """
    counted = pairs.where("error IS NOT NULL").groupBy("zone", "bucket", "error").agg(F.count(F.lit(1)).alias("times"))
    group = Window.partitionBy("zone", "bucket")
    ranked = counted.withColumn("rank", F.sum("times").over(group.orderBy("error"))).withColumn("n_errors", F.sum("times").over(group))
    at = lambda tenths: F.min(F.when(F.col("rank") * 10 >= F.col("n_errors") * tenths, F.col("error")))
    return ranked.groupBy("zone", "bucket").agg(F.max("n_errors").alias("n_errors"), at(1).alias("e10"), at(9).alias("e90"))


def outlook_band(outlook: DataFrame, band: DataFrame, least: int = 30) -> DataFrame:
    """Each forecast with the range that past errors of its zone and bucket suggest; no range from fewer than ``least``."""
    rows = outlook.join(band, ["zone", "bucket"], "left").withColumn("n_errors", F.coalesce("n_errors", F.lit(0)))
    bound = lambda e: F.when(F.col("n_errors") >= least, F.col("forecast_tmpf") - F.col(e))
    return rows.select("zone", "valid_ts_utc", "snapshot_ts_utc", "bucket", "forecast_tmpf", "n_errors", bound("e90").alias("low"), bound("e10").alias("high"))
