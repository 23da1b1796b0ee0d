"""Recovery of the vendor's daily files from the share and the mailbox."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wxverify.functions.timeparts import iso_date
from wxverify.operators import scoring
from wxverify.plans import defaults, inputs
from wxverify.session import scratch_path, use_utc
from wxverify.sources import captures, vendor
from wxverify.sources.sinks import path_exists, read_scores, replace_partitions, stage, upsert_scores
from wxverify.sources.tables import read_table

log = logging.getLogger(__name__)

RECOVERED = "capture_file string, origin string, line string, d_temp string, h_temp string, q_temp string, c_region long, c_weather_source int, capture_date date"


def run_vendor_recovery(spark: SparkSession, root: str, store: str) -> None:
    """Store the lines of one export file per date under ``store``, replacing the dates that were found."""
    use_utc(spark)
    files = captures.recovered_files(read_table(spark, root, "landed_files"), read_table(spark, root, "deliveries"))
    lines = vendor.file_lines(files, ("origin",)).withColumn("capture_date", vendor.capture_date(F.col("capture_file")))
    replace_partitions(lines, store, "capture_date", ("c_region",))


def read_recovered(spark: SparkSession, store: str) -> DataFrame:
    """The stored lines; none if no file had any."""
    return spark.read.schema(RECOVERED).parquet(store) if path_exists(spark, store) else spark.createDataFrame([], RECOVERED)


def vendor_day_recovery(spark: SparkSession, root: str) -> DataFrame:
    """Forecasts of the vendor's daily files, rebuilt from the share and, for days missing there, from the mailbox."""
    store = scratch_path(spark, "recovered-captures")
    run_vendor_recovery(spark, root, store)
    return recovered_forecasts(spark, store, inputs.zone_list(spark, root)).select("snapshot_ts_utc", "valid_ts_utc", "zone", "forecast_tmpf", "origin")


def recovered_forecasts(spark: SparkSession, store: str, zone_list: DataFrame) -> DataFrame:
    """Forecast rows of the stored lines, with their ``origin``."""
    lines = read_recovered(spark, store).drop("capture_date")
    return vendor.vendor_forecasts(lines, zone_list, carry=("origin",), identity=("capture_file", "line"))


def run_archive_backfill(
    spark: SparkSession, root: str, store: str, start: str = defaults.PERIOD_START, end: str = defaults.PERIOD_END
) -> list[str]:
    """Recover the vendor's files, score them for target dates ``start`` through ``end`` and merge the scores.

    ``store`` keeps the files' lines by date under ``captures`` and the score table, which begins as that of ``root``.
    A second run changes nothing.  Returns the dates of recovered files that yield no score.
    """
    use_utc(spark)
    captured, scored = f"{store}/captures", f"{store}/{inputs.SCORES_BY_BUCKET}"
    if not path_exists(spark, scored):
        replace_partitions(inputs.score_history(spark, root), scored, "asos_date", ("zone", "source", "bucket"))
    run_vendor_recovery(spark, root, captured)
    zl = inputs.zone_list(spark, root)
    forecasts = scoring.unified_forecasts(recovered_forecasts(spark, captured, zl))
    pairs = stage(scoring.score_detail(forecasts, inputs.hourly_truth(spark, root, start, end, zl)).where("bucket IS NOT NULL"), "scored-pairs")
    upsert_scores(spark, scored, scoring.score_by_bucket(pairs))
    files = captures.recovered_files(read_table(spark, root, "landed_files"), read_table(spark, root, "deliveries"))
    dates = files.select(F.regexp_extract("capture_file", vendor.MORNING_FILE, 1).alias("day"))
    # At most one row per calendar date.
    return sorted(r.day for r in dates.join(pairs.select(iso_date(F.col("snapshot_ts_utc")).alias("day")), "day", "left_anti").collect())


def archive_backfill(spark: SparkSession, root: str) -> DataFrame:
    """The stored score table after the vendor's recovered files have been scored and merged into it."""
    store = scratch_path(use_utc(spark), "archive-store")
    unscored = run_archive_backfill(spark, root, store)
    if unscored:
        log.info("recovered files without a score: %s", ", ".join(unscored))
    return read_scores(spark, f"{store}/{inputs.SCORES_BY_BUCKET}")
