"""Reports over the stored daily score table (date x zone x source x bucket).

Pooling across days weights each day's MAE by its number of scored pairs
(sum(mae * n) / sum(n)); the trailing view is deliberately unweighted.
Every stored row counts, including keys stored more than once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wxverify.schemas import SCORE_KEY

GROUP = ("zone", "source", "bucket")


def weighted(metric: str) -> Column:
    """n-weighted mean of a daily metric; NULL when no pairs were scored."""
    return F.try_divide(F.sum(F.col(metric) * F.col("n")), F.sum("n"))


def grade(total_obs: Column) -> Column:
    """Trust grade of a pooled result by its number of scored pairs."""
    return (
        F.when(total_obs < 30, "insufficient")
        .when(total_obs < 100, "usable")
        .when(total_obs < 200, "serious")
        .otherwise("decisive")
    )


def latest_scores(scores: DataFrame) -> DataFrame:
    """All stored rows of the greatest asos_date (ISO text, so text order is date order)."""
    latest = scores.agg(F.max("asos_date").alias("asos_date"))
    return scores.join(latest, "asos_date", "left_semi")


def pooled_accuracy(scores: DataFrame) -> DataFrame:
    return scores.groupBy(*GROUP).agg(
        F.sum("n").cast("long").alias("total_obs"),
        F.count_distinct("asos_date").alias("days"),
        weighted("mae").alias("weighted_mae"),
        weighted("bias").alias("weighted_bias"),
        F.min("asos_date").alias("first_date"),
        F.max("asos_date").alias("last_date"),
    )


def trailing_mae(scores: DataFrame, as_of: str, days: int, source: str, bucket: str) -> DataFrame:
    """Unweighted mean of daily MAE per zone from ``as_of - days`` through ``as_of``; best first."""
    end = F.to_date(F.lit(as_of))
    lo = F.date_format(F.date_sub(end, days), "yyyy-MM-dd")
    hi = F.date_format(end, "yyyy-MM-dd")
    rows = scores.filter(
        (F.col("source") == source) & (F.col("bucket") == bucket) & F.col("asos_date").between(lo, hi)
    )
    out = rows.groupBy("zone").agg(F.avg("mae").alias("mae_7d"), F.count(F.lit(1)).alias("n_days"))
    return out.orderBy("mae_7d", "zone")


def mae_pivot(scores: DataFrame, sources=("noaa", "vendor")) -> DataFrame:
    """(zone, bucket) x source matrix of plain mean MAE."""
    aggs = [F.avg(F.when(F.col("source") == s, F.col("mae"))).alias(f"{s}_mae") for s in sources]
    return scores.groupBy("zone", "bucket").agg(*aggs)


def sample_size_grade(pooled: DataFrame) -> DataFrame:
    return pooled.select(
        *GROUP,
        "total_obs",
        "weighted_mae",
        grade(F.col("total_obs")).alias("grade"),
        (F.col("total_obs") >= 200).alias("can_name_winner"),
    )


def weekly_sample_grade(scores: DataFrame) -> DataFrame:
    """Pooled accuracy per ISO week (starting Monday), zone, source and bucket, with its grade."""
    wk = F.date_trunc("week", F.to_date("asos_date")).cast("date")
    g = scores.withColumn("week_start", wk).groupBy("week_start", *GROUP).agg(
        F.sum("n").cast("long").alias("total_obs"), weighted("mae").alias("weighted_mae")
    )
    return g.select(
        "week_start",
        *GROUP,
        "total_obs",
        "weighted_mae",
        grade(F.col("total_obs")).alias("grade"),
        (F.col("total_obs") >= 30).alias("shown"),
    )


def source_head_to_head(scores: DataFrame, bucket: str, a: str = "vendor", b: str = "noaa") -> DataFrame:
    """Per zone with both sources in ``bucket``: pooled MAEs, delta = b - a, the winner and its tally."""
    p = scores.filter(F.col("bucket") == bucket).groupBy("zone").agg(
        F.try_divide(
            F.sum(F.when(F.col("source") == a, F.col("mae") * F.col("n"))),
            F.sum(F.when(F.col("source") == a, F.col("n"))),
        ).alias(f"{a}_mae"),
        F.try_divide(
            F.sum(F.when(F.col("source") == b, F.col("mae") * F.col("n"))),
            F.sum(F.when(F.col("source") == b, F.col("n"))),
        ).alias(f"{b}_mae"),
        F.max((F.col("source") == a).cast("int")).alias("_has_a"),
        F.max((F.col("source") == b).cast("int")).alias("_has_b"),
    )
    p = p.filter((F.col("_has_a") == 1) & (F.col("_has_b") == 1)).drop("_has_a", "_has_b")
    delta = F.col(f"{b}_mae") - F.col(f"{a}_mae")
    p = p.withColumn("delta", delta).withColumn(
        "winner", F.when(F.col("delta") > 0, F.lit(a)).when(F.col("delta") < 0, F.lit(b)).when(
            F.col("delta") == 0, F.lit("tie"))
    )
    # One row per zone: the tally is a small aggregate joined back.
    tally = p.groupBy(F.col("winner").alias("_w")).agg(
        F.count(F.lit(1)).alias("zones_won_by_winner"),
        F.avg(F.when(F.col("winner") != "tie", F.abs("delta"))).alias("mean_margin_of_winner"),
    )
    out = p.join(tally, p["winner"].eqNullSafe(tally["_w"]), "left").select(
        "zone", f"{a}_mae", f"{b}_mae", "delta", "winner", "zones_won_by_winner", "mean_margin_of_winner"
    )
    return out


def unit_drift_alarm(scores: DataFrame, threshold: float = 40.0) -> DataFrame:
    """Days whose pooled daily MAE jumps to ``threshold`` or more from below it (or from no prior day)."""
    daily = scores.groupBy("zone", "source", "asos_date").agg(weighted("mae").alias("daily_mae"))
    # One row per stored date of a zone and source: bounded by the calendar.
    w = Window.partitionBy("zone", "source").orderBy("asos_date")
    d = daily.select(
        "*", F.lag("asos_date").over(w).alias("prev_date"), F.lag("daily_mae").over(w).alias("prev_mae")
    )
    alarm = (F.col("daily_mae") >= threshold) & (F.col("prev_date").isNull() | (F.col("prev_mae") < threshold))
    return d.filter(alarm).select("zone", "source", "asos_date", "daily_mae", "prev_date", "prev_mae")


def zone_source_leaderboard(pooled: DataFrame, min_obs: int = 200) -> DataFrame:
    """Per zone and bucket, the source with the lowest pooled MAE among those with enough pairs."""
    eligible = F.col("total_obs") >= min_obs
    best = F.min_by(F.col("source"), F.when(eligible, F.struct("weighted_mae", "source")))
    best_mae = F.min_by(F.col("weighted_mae"), F.when(eligible, F.struct("weighted_mae", "source")))
    return pooled.groupBy("zone", "bucket").agg(
        best.alias("best_source"),
        best_mae.alias("best_mae"),
        F.count(F.when(eligible, 1)).alias("sources_compared"),
    )


def score_history_audit(scores: DataFrame, tol: float = 1e-6) -> DataFrame:
    """Keys stored more than once, or holding rows that break |bias| <= mae <= rmse <= max_abs_error."""
    lawful = (
        (F.col("n") >= 1)
        & (F.abs("bias") <= F.col("mae") + tol)
        & (F.col("mae") <= F.col("rmse") + tol)
        & (F.col("rmse") <= F.col("max_abs_error") + tol)
    )
    g = scores.groupBy(*SCORE_KEY).agg(
        F.count(F.lit(1)).alias("copies"),
        F.count(F.when(~F.coalesce(lawful, F.lit(False)), 1)).alias("breaking"),
    )
    return g.filter((F.col("copies") > 1) | (F.col("breaking") > 0))


def bad_score_streaks(scores: DataFrame, threshold: float = 5.0, min_days: int = 3) -> DataFrame:
    """Runs of consecutive calendar days with MAE above ``threshold`` per zone, source and bucket."""
    bad = (
        scores.filter(F.col("mae") > threshold)
        .groupBy(*GROUP, "asos_date")
        .agg(F.max("mae").alias("worst"))
        .withColumn("d", F.to_date("asos_date"))
    )
    # Gaps and islands: consecutive days share (day - rank).  One row per bad day of a key.
    w = Window.partitionBy(*GROUP).orderBy("d")
    runs = bad.withColumn("island", F.date_sub(F.col("d"), F.row_number().over(w)))
    out = runs.groupBy(*GROUP, "island").agg(
        F.min("asos_date").alias("first_date"),
        F.max("asos_date").alias("last_date"),
        F.count(F.lit(1)).alias("days"),
        F.max("worst").alias("worst_mae"),
    )
    return out.filter(F.col("days") >= min_days).drop("island")
