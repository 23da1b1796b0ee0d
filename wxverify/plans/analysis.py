"""Analytics over scored pairs of the whole period."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wxverify.functions.timeparts import bucket_label, lead_hours
from wxverify.operators import detail as ops
from wxverify.operators import truth as truth_ops
from wxverify.plans import defaults, inputs
from wxverify.schemas import SCORE_DETAIL
from wxverify.session import scratch_path, use_utc
from wxverify.sources import vendor
from wxverify.sources.sinks import replace_partitions, stage
from wxverify.sources.tables import read_table
from wxverify.sources.zones import station_lookup


def error_drilldown(
    spark: SparkSession, root: str, zone: str = defaults.DRILL_ZONE, day: str = defaults.SCORE_DAY
) -> DataFrame:
    """Scored rows of one zone and day (all buckets), ordered by hour, source and lead."""
    detail = inputs.score_detail(spark, root, day, day)
    d = detail.filter((F.col("zone") == zone) & (F.col("asos_date") == day))
    return d.select(
        "valid_ts_utc", "source", "snapshot_ts_utc", "leadtime_h", "forecast_tmpf", "tmpf_observed", "error"
    ).orderBy("valid_ts_utc", "source", "leadtime_h")


def error_by_hour_of_day(spark: SparkSession, root: str) -> DataFrame:
    """Bias and MAE by UTC hour of day per zone and source, exposing clock slips and single bad hours."""
    return ops.error_by_hour_of_day(inputs.bucketed_detail(spark, root))


def error_by_lead_hour(spark: SparkSession, root: str) -> DataFrame:
    """Skill curve: error per zone, source and whole hour of lead time, nowcast to seven days."""
    return ops.error_by_lead_hour(inputs.score_detail(spark, root))


def approx_error_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of absolute error per zone, source and bucket."""
    return ops.error_quantiles(inputs.bucketed_detail(spark, root))


def bias_correction_fit(spark: SparkSession, root: str, split_day: str = defaults.FIT_SPLIT_DAY) -> DataFrame:
    """Linear correction per zone, source and bucket learned from days before ``split_day``."""
    # As an end of the period, the split reaches the scan of the history.
    last = (dt.date.fromisoformat(split_day) - dt.timedelta(days=1)).isoformat()
    return ops.bias_correction_fit(stage(inputs.bucketed_detail(spark, root, end=last), "scored-pairs"))


def bias_corrected_scores(spark: SparkSession, root: str, split_day: str = defaults.FIT_SPLIT_DAY) -> DataFrame:
    """Walk-forward check: the correction fitted before ``split_day`` applied on and after it."""
    pairs = stage(inputs.bucketed_detail(spark, root), "scored-pairs")
    before = F.col("asos_date") < split_day
    return ops.bias_corrected_scores(pairs.where(~before), ops.bias_correction_fit(pairs.where(before)))


def source_difference_test(spark: SparkSession, root: str) -> DataFrame:
    """Paired test of the two sources on shared target hours: mean MAE difference and its t statistic."""
    return ops.source_difference_test(inputs.bucketed_detail(spark, root))


def vendor_timezone_check(spark: SparkSession, root: str) -> DataFrame:
    """How well the vendor's actuals match station truth when their clock is shifted by -3..+3 hours."""
    zl = inputs.zone_list(spark, root)
    actuals = vendor.vendor_actuals(read_table(spark, root, "vendor_capture"), zl)
    return ops.clock_shift_check(actuals, inputs.hourly_truth(spark, root, zl=zl), spark)


def skill_vs_persistence(spark: SparkSession, root: str) -> DataFrame:
    """Forecast skill against the 'nothing changes' baseline, per zone, source and bucket."""
    zl = inputs.zone_list(spark, root)
    readings = stage(inputs.readings(spark, root).join(station_lookup(zl).select("station", "zone"), "station"), "zone-readings")
    return ops.skill_vs_persistence(stage(inputs.bucketed_detail(spark, root, zl), "scored-pairs"), readings)


def revision_skill(spark: SparkSession, root: str) -> DataFrame:
    """How often an updated forecast came closer to the observed temperature, from the stored pairs."""
    return ops.revision_skill(read_table(use_utc(spark), root, "hourly_detail"))


def worst_errors(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """The k largest forecast errors per zone and source over the period (all lead times)."""
    return ops.worst_errors(inputs.score_detail(spark, root), k)


def source_blend(spark: SparkSession, root: str, split_day: str = defaults.FIT_SPLIT_DAY) -> DataFrame:
    """The best mix of both sources before ``split_day``, and its error against theirs from that day on."""
    return ops.source_blend(inputs.bucketed_detail(spark, root), split_day)


def truth_window_study(spark: SparkSession, root: str, tolerances: tuple[int, ...] = (5, 30, 90, 180)) -> DataFrame:
    """Hours filled and forecast error per zone if observed truth took readings up to so many minutes away."""
    zl = inputs.zone_list(spark, root)
    start, end = defaults.PERIOD_START, defaults.PERIOD_END
    lead = lead_hours(F.col("valid_ts_utc"), F.col("snapshot_ts_utc"))
    forecasts = inputs.unified_forecasts(spark, root, zl, start, end).where(bucket_label(lead).isNotNull())
    return truth_ops.window_study(inputs.readings(spark, root), station_lookup(zl), forecasts, start, end, tolerances)


def vendor_unit_check(spark: SparkSession, root: str) -> DataFrame:
    """Whether each vendor file's values are in °F or °C, and whether that differs from the unit on record."""
    zl = inputs.zone_list(spark, root)
    return vendor.unit_check(read_table(spark, root, "vendor_capture"), zl, inputs.hourly_truth(spark, root, zl=zl))


def store_error_sketches(pairs: DataFrame, store: str) -> None:
    """Replace the stored error summaries of the dates that ``pairs`` has; all others stay."""
    replace_partitions(ops.error_sketches(pairs), store, "asos_date", ("zone", "source", "bucket"))


def read_quantile_trend(spark: SparkSession, store: str) -> DataFrame:
    """The trend from stored summaries alone."""
    return ops.quantile_trend(spark.read.schema("zone string, source string, bucket string, n long, errors binary, asos_date string").parquet(store))


def error_quantile_trend(spark: SparkSession, root: str) -> DataFrame:
    """Median, 90th and 99th percentile of forecast error over each trailing week.

    Summaries of the stored pairs come first; then those of each date that is scored anew take their place.
    """
    store = scratch_path(use_utc(spark), "error-summaries")
    store_error_sketches(read_table(spark, root, "hourly_detail").select(*SCORE_DETAIL.fieldNames()), store)
    store_error_sketches(inputs.score_detail(spark, root), store)
    return read_quantile_trend(spark, store)
