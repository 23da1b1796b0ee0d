"""Reports over the stored score table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wxverify.operators import scores as ops
from wxverify.plans import defaults, inputs


def latest_scores(spark: SparkSession, root: str) -> DataFrame:
    """The stored score rows of the most recent scored date."""
    return ops.latest_scores(inputs.score_history(spark, root))


def pooled_accuracy(spark: SparkSession, root: str) -> DataFrame:
    """Accuracy over all stored days per zone, source and bucket, each day weighted by its pairs."""
    return ops.pooled_accuracy(inputs.score_history(spark, root))


def trailing_mae(
    spark: SparkSession,
    root: str,
    as_of: str = defaults.TRAILING_AS_OF,
    days: int = defaults.TRAILING_DAYS,
    source: str = defaults.TRAILING_SOURCE,
    bucket: str = defaults.TRAILING_BUCKET,
) -> DataFrame:
    """Unweighted mean of daily MAE over the last week per zone for one source and bucket, best first."""
    return ops.trailing_mae(inputs.score_history(spark, root), as_of, days, source, bucket)


def mae_pivot(spark: SparkSession, root: str) -> DataFrame:
    """Mean MAE matrix: one row per zone and bucket, one column per source."""
    return ops.mae_pivot(inputs.score_history(spark, root))


def source_head_to_head(spark: SparkSession, root: str, bucket: str = defaults.HEAD_TO_HEAD_BUCKET) -> DataFrame:
    """Which source forecasts each zone better in one bucket, by how much, and the tally of wins."""
    return ops.source_head_to_head(inputs.score_history(spark, root), bucket)


def sample_size_grade(spark: SparkSession, root: str) -> DataFrame:
    """Pooled results graded by their number of scored pairs, so small samples are not trusted."""
    return ops.sample_size_grade(ops.pooled_accuracy(inputs.score_history(spark, root)))


def weekly_sample_grade(spark: SparkSession, root: str) -> DataFrame:
    """Pooled accuracy per week, zone, source and bucket, with small samples marked insufficient."""
    return ops.weekly_sample_grade(inputs.score_history(spark, root))


def unit_drift_alarm(spark: SparkSession, root: str) -> DataFrame:
    """Days on which a source's daily MAE for a zone jumps to 40 °F or more (a unit change)."""
    return ops.unit_drift_alarm(inputs.score_history(spark, root))


def zone_source_leaderboard(spark: SparkSession, root: str) -> DataFrame:
    """Per zone and bucket, the source with the lowest pooled MAE among well-sampled ones."""
    return ops.zone_source_leaderboard(ops.pooled_accuracy(inputs.score_history(spark, root)))


def score_history_audit(spark: SparkSession, root: str) -> DataFrame:
    """Score keys stored more than once, and rows breaking |bias| <= mae <= rmse <= max."""
    return ops.score_history_audit(inputs.score_history(spark, root))


def bad_score_streaks(spark: SparkSession, root: str) -> DataFrame:
    """Runs of at least three consecutive days with MAE above 5 °F per zone, source and bucket."""
    return ops.bad_score_streaks(inputs.score_history(spark, root))
