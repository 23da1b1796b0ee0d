"""Analytics over scored pairs: error by hour and lead, quantiles, bias correction, source tests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wxverify.functions.timeparts import bucket_label, lead_hours
from wxverify.operators.scoring import NOAA, VENDOR
from wxverify.sources.sinks import stage

GROUP = ("zone", "source", "bucket")


def error_by_hour_of_day(detail: DataFrame) -> DataFrame:
    """Bias and MAE by UTC hour of day per zone and source; the largest error's share of all error."""
    g = detail.groupBy("zone", "source", F.hour("valid_ts_utc").alias("hour_utc")).agg(
        F.count(F.lit(1)).alias("n"),
        F.avg("error").alias("bias"),
        F.avg("abs_error").alias("mae"),
        F.max("abs_error").alias("max_abs_error"),
        F.sum("abs_error").alias("_total"),
    )
    share = F.when(F.col("_total") != 0, F.col("max_abs_error") / F.col("_total"))
    return g.withColumn("max_share", share).drop("_total")


def error_by_lead_hour(detail: DataFrame, max_lead: int = 168) -> DataFrame:
    """Skill curve: error per zone, source and whole hour of lead in [0, max_lead)."""
    d = detail.filter((F.col("leadtime_h") >= 0) & (F.col("leadtime_h") < max_lead))
    return d.groupBy("zone", "source", F.floor("leadtime_h").cast("int").alias("lead_hour")).agg(
        F.count(F.lit(1)).alias("n"),
        F.avg("abs_error").alias("mae"),
        F.avg("error").alias("bias"),
        F.sqrt(F.avg(F.col("error") * F.col("error"))).alias("rmse"),
    )


def error_quantiles(detail: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate p50, p90, p99 of absolute error per zone, source and bucket.

    ``percentile_approx`` keeps a bounded sketch per group (rank error at most
    n / accuracy), so a hot group never has to be held whole.
    """
    q = F.percentile_approx("abs_error", [0.5, 0.9, 0.99], accuracy)
    g = detail.groupBy(*GROUP).agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
    return g.select(*GROUP, "n", *[F.col("q")[i].cast("double").alias(n) for i, n in enumerate(("p50", "p90", "p99"))])


def bias_correction_fit(train: DataFrame) -> DataFrame:
    """Least-squares line observed ~ intercept + slope * forecast per zone, source and bucket (n >= 2).

    Constant forecasts give slope 1 and the mean observed-minus-forecast as
    intercept.  ``train_mae`` is the in-sample error of the line.
    """
    f, o = F.col("forecast_tmpf"), F.col("tmpf_observed")
    m = train.groupBy(*GROUP).agg(
        F.count(F.lit(1)).alias("n"),
        F.covar_pop(f, o).alias("_cov"),
        F.var_pop(f).alias("_var"),
        F.avg(f).alias("_mf"),
        F.avg(o).alias("_mo"),
        F.avg(o - f).alias("_mdiff"),
    ).filter(F.col("n") >= 2)
    slope = F.when(F.col("_var") == 0, F.lit(1.0)).otherwise(F.col("_cov") / F.col("_var"))
    m = m.withColumn("slope", slope).withColumn(
        "intercept",
        F.when(F.col("_var") == 0, F.col("_mdiff")).otherwise(F.col("_mo") - F.col("slope") * F.col("_mf")),
    ).select(*GROUP, "n", "slope", "intercept")
    resid = train.join(m.select(*GROUP, "slope", "intercept"), list(GROUP), "inner").select(
        *GROUP, F.abs(o - (F.col("intercept") + F.col("slope") * f)).alias("r")
    )
    mae = resid.groupBy(*GROUP).agg(F.avg("r").alias("train_mae"))
    return m.join(mae, list(GROUP), "inner").select(*GROUP, "n", "slope", "intercept", "train_mae")


def bias_corrected_scores(test: DataFrame, fit: DataFrame) -> DataFrame:
    """Raw versus corrected MAE on held-out rows whose group has a fitted line."""
    t = test.join(fit.select(*GROUP, "slope", "intercept"), list(GROUP), "inner")
    corrected = F.col("intercept") + F.col("slope") * F.col("forecast_tmpf")
    g = t.groupBy(*GROUP).agg(
        F.count(F.lit(1)).alias("n"),
        F.avg("abs_error").alias("mae_raw"),
        F.avg(F.abs(corrected - F.col("tmpf_observed"))).alias("mae_corrected"),
    )
    return g.withColumn("gain", F.col("mae_raw") - F.col("mae_corrected"))


def source_difference_test(detail: DataFrame, a: str = NOAA, b: str = VENDOR) -> DataFrame:
    """Paired comparison on shared target hours: mean and sd of d = MAE(a) - MAE(b), with a t statistic."""
    per_hour = detail.groupBy("zone", "bucket", "valid_ts_utc").agg(
        F.avg(F.when(F.col("source") == a, F.col("abs_error"))).alias("_a"),
        F.avg(F.when(F.col("source") == b, F.col("abs_error"))).alias("_b"),
    )
    d = per_hour.filter(F.col("_a").isNotNull() & F.col("_b").isNotNull()).withColumn("d", F.col("_a") - F.col("_b"))
    g = d.groupBy("zone", "bucket").agg(
        F.count(F.lit(1)).alias("n_hours"), F.avg("d").alias("mean_d"), F.stddev_samp("d").alias("sd_d")
    )
    t = F.when(F.col("sd_d").isNotNull() & (F.col("sd_d") != 0), F.col("mean_d") / (F.col("sd_d") / F.sqrt("n_hours")))
    return g.withColumn("t_stat", t)


def clock_shift_check(actuals: DataFrame, truth: DataFrame, spark: SparkSession, max_shift: int = 3) -> DataFrame:
    """MAE of vendor actuals against truth at valid + s hours, for every shift s in [-max_shift, max_shift]."""
    shifts = spark.range(-max_shift, max_shift + 1).select(F.col("id").cast("int").alias("shift_h"))
    obs = truth.filter(F.col("tmpf_observed").isNotNull()).select("zone", "valid_ts_utc", "tmpf_observed")
    shifted = actuals.withColumn("shift_h", F.explode(F.sequence(F.lit(-max_shift), F.lit(max_shift)))).withColumn(
        "target", F.col("valid_ts_utc") + F.make_dt_interval(F.lit(0), F.col("shift_h"))
    )
    pairs = shifted.join(
        obs.withColumnRenamed("valid_ts_utc", "target"), ["zone", "target"], "inner"
    )
    g = pairs.groupBy("shift_h").agg(
        F.count(F.lit(1)).alias("n"), F.avg(F.abs(F.col("actual_tmpf") - F.col("tmpf_observed"))).alias("mae")
    )
    return shifts.join(g, "shift_h", "left").select(
        "shift_h", F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("n"), "mae"
    )


def last_reading(issues: DataFrame, readings: DataFrame) -> DataFrame:
    """For every (zone, snapshot_ts_utc) the last reading at or before it, however old.

    ``readings`` has ``zone, ts, tmpf``.  An issue meets the readings of its own
    hour and the last one from before that hour, which is carried forward over
    one row per zone and hour.
    """
    asked = issues.select("zone", "snapshot_ts_utc", F.date_trunc("hour", "snapshot_ts_utc").alias("hour"))
    known = readings.filter(F.col("tmpf").isNotNull()).select(
        "zone", F.date_trunc("hour", "ts").alias("hour"), F.struct("ts", "tmpf").alias("reading")
    )
    hours = known.unionByName(asked.select("zone", "hour"), allowMissingColumns=True)
    hours = hours.groupBy("zone", "hour").agg(F.max("reading").alias("reading"))
    before = Window.partitionBy("zone").orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    carried = hours.select("zone", "hour", F.last("reading", ignorenulls=True).over(before).alias("reading"))
    met = asked.join(known.unionByName(carried.filter(F.col("reading").isNotNull())), ["zone", "hour"])
    met = met.filter(F.col("reading.ts") <= F.col("snapshot_ts_utc"))
    last = met.groupBy("zone", "snapshot_ts_utc").agg(F.max("reading").alias("last"))
    return last.select("zone", "snapshot_ts_utc", F.col("last.ts").alias("persisted_at"), F.col("last.tmpf").alias("persisted"))


def skill_vs_persistence(detail: DataFrame, readings: DataFrame) -> DataFrame:
    """Skill of each source against persistence, per zone, source and bucket.

    Persistence predicts that the last temperature read when the forecast was
    issued stays unchanged.  Pairs without such a reading are left out of both
    errors, and so are target hours which that very reading may stand for.
    skill = 1 - mae / mae_persistence; NULL when persistence is perfect.
    """
    last = last_reading(detail.select("zone", "snapshot_ts_utc").distinct(), readings)
    apart = F.abs(F.unix_seconds("valid_ts_utc") - F.unix_seconds("persisted_at")) > 30 * 60
    g = detail.join(last, ["zone", "snapshot_ts_utc"]).filter(apart).groupBy(*GROUP).agg(
        F.count(F.lit(1)).alias("n"),
        F.avg("abs_error").alias("mae"),
        F.avg(F.abs(F.col("persisted") - F.col("tmpf_observed"))).alias("mae_persistence"),
    )
    return g.withColumn(
        "skill", F.when(F.col("mae_persistence") != 0, 1 - F.col("mae") / F.col("mae_persistence"))
    )


def revision_skill(detail: DataFrame) -> DataFrame:
    """Whether newer forecasts of the same hour come closer, per zone, source and bucket.

    Each issue is compared with the issue before it for the same target hour.
    Repeated pairs count once, and an issue stored with several values is
    taken at their mean.  The groups are the issues of one target hour.
    """
    key = ["zone", "source", "valid_ts_utc"]
    issues = detail.select(*key, "snapshot_ts_utc", "forecast_tmpf", "abs_error", "tmpf_observed", "leadtime_h", "bucket", "error", "asos_date")
    issues = issues.distinct().groupBy(*key, "snapshot_ts_utc").agg(
        F.avg("forecast_tmpf").alias("forecast"), F.avg("abs_error").alias("miss")
    )
    before = Window.partitionBy(*key).orderBy("snapshot_ts_utc")
    pairs = issues.select(
        *key, "forecast", "miss",
        bucket_label(lead_hours(F.col("valid_ts_utc"), F.col("snapshot_ts_utc"))).alias("bucket"),
        F.lag("forecast").over(before).alias("old_forecast"),
        F.lag("miss").over(before).alias("old_miss"),
    ).filter(F.col("bucket").isNotNull() & F.col("old_miss").isNotNull())
    revised = F.col("forecast") != F.col("old_forecast")
    return pairs.groupBy(*GROUP).agg(
        F.count(F.lit(1)).alias("n_issues"),
        F.count_if(revised).alias("n_revised"),
        F.count_if(revised & (F.col("miss") < F.col("old_miss"))).alias("n_closer"),
        F.count_if(revised & (F.col("miss") > F.col("old_miss"))).alias("n_farther"),
        F.avg(F.col("old_miss") - F.col("miss")).alias("mean_gain"),
    )


def worst_errors(detail: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` scored pairs with the largest absolute error per zone and source.

    Two phases keep every window group bounded however hot a zone is: the top
    ``k`` per (zone, source, day), then the top ``k`` of those per (zone,
    source), which holds at most ``k`` rows per day.  Ties break on target
    hour, issue time and forecast, so the result is deterministic.
    """
    order = [F.col("abs_error").desc(), F.col("valid_ts_utc"), F.col("snapshot_ts_utc"), F.col("forecast_tmpf")]
    cols = ["zone", "source", "asos_date", "valid_ts_utc", "snapshot_ts_utc", "leadtime_h", "bucket",
            "forecast_tmpf", "tmpf_observed", "error", "abs_error"]
    per_day = detail.select(*cols).withColumn(
        "_r", F.row_number().over(Window.partitionBy("zone", "source", "asos_date").orderBy(*order))
    ).filter(F.col("_r") <= k)
    ranked = per_day.withColumn("rank", F.row_number().over(Window.partitionBy("zone", "source").orderBy(*order)))
    return ranked.filter(F.col("rank") <= k).select("zone", "source", "rank", *cols[2:])


def source_blend(detail: DataFrame, split_day: str, a: str = "noaa", b: str = "vendor") -> DataFrame:
    """The mix of two sources with the least squared error before ``split_day``, tested from that day on.

    Per zone and bucket, ``weight`` is the share of ``a``, from 0 to 1.  It follows from sums over the training hours,
    which add up from any parts of the data.  Hours count that both sources forecast in the bucket.
    """
    mean = lambda source: F.avg(F.when(F.col("source") == source, F.col("forecast_tmpf")))
    hours = detail.where(F.col("bucket").isNotNull()).groupBy("zone", "bucket", "valid_ts_utc").agg(
        mean(a).alias("p"), mean(b).alias("v"), F.first("tmpf_observed").alias("o"), F.min("asos_date").alias("day")
    ).where("p IS NOT NULL AND v IS NOT NULL")
    hours = stage(hours.withColumn("train", F.col("day") < split_day), "shared-hours")
    apart, wanted = F.col("p") - F.col("v"), F.col("o") - F.col("v")
    sums = hours.where("train").groupBy("zone", "bucket").agg(
        F.count(F.lit(1)).alias("n_train"), F.sum(apart * apart).alias("pp"), F.sum(apart * wanted).alias("po")
    )
    best = F.when(F.col("pp") == 0, 0.5).otherwise(F.greatest(F.lit(0.0), F.least(F.lit(1.0), F.try_divide("po", "pp"))))
    tested = hours.where("NOT train").join(sums.select("zone", "bucket", "n_train", best.alias("weight")), ["zone", "bucket"])
    off = lambda value: F.avg(F.abs(value - F.col("o")))
    return tested.groupBy("zone", "bucket").agg(
        F.first("n_train").alias("n_train"),
        F.count(F.lit(1)).alias("n_test"),
        F.first("weight").alias("weight"),
        off(F.col("p")).alias(f"mae_{a}"),
        off(F.col("v")).alias(f"mae_{b}"),
        off(F.col("weight") * F.col("p") + (1 - F.col("weight")) * F.col("v")).alias("mae_blend"),
    )


def error_sketches(pairs: DataFrame, size: int = 1000) -> DataFrame:
    """A mergeable summary of absolute errors (a KLL sketch) per scored date, zone, source and bucket."""
    held = pairs.where(F.col("bucket").isNotNull()).groupBy("asos_date", "zone", "source", "bucket")
    return held.agg(F.count(F.lit(1)).alias("n"), F.kll_sketch_agg_double("abs_error", F.lit(size)).alias("errors"))


def quantile_trend(sketches: DataFrame, days: int = 7) -> DataFrame:
    """Median, 90th and 99th percentile of error over the ``days`` dates that end on each date with pairs."""
    key = ("zone", "source", "bucket", "asos_date")
    served = F.transform(F.sequence(F.lit(0), F.lit(days - 1)), lambda i: F.date_format(F.date_add(F.to_date("asos_date"), i), "yyyy-MM-dd"))
    offered = sketches.select("zone", "source", "bucket", F.explode(served).alias("asos_date"), "n", "errors")
    merged = offered.join(sketches.select(*key), list(key), "left_semi").groupBy(*key).agg(
        F.sum("n").alias("n"), F.kll_merge_agg_double("errors").alias("errors")
    )
    at = lambda rank: F.kll_sketch_get_quantile_double("errors", F.lit(rank))
    return merged.select(*key, "n", at(0.5).alias("p50"), at(0.9).alias("p90"), at(0.99).alias("p99"))
