"""Invariants of the scores: metric order, pooling, dense truth, lead-hour consistency."""

from pyspark.sql import functions as F

from wxverify.plans import analysis, inputs, truth


def test_lead_hours_pool_to_buckets(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    by_hour = analysis.error_by_lead_hour(spark, root).withColumn(
        "bucket",
        F.when(F.col("lead_hour") < 6, "0-6h").when(F.col("lead_hour") < 24, "6-24h").when(F.col("lead_hour") < 48, "24-48h")
        .when(F.col("lead_hour") < 72, "48-72h").otherwise("72-168h"),
    )
    pooled = by_hour.groupBy("zone", "source", "bucket").agg((F.sum(F.col("mae") * F.col("n")) / F.sum("n")).alias("m"))
    direct = inputs.bucketed_detail(spark, root).groupBy("zone", "source", "bucket").agg(F.avg("abs_error").alias("d"))
    j = pooled.join(direct, ["zone", "source", "bucket"])
    assert j.count() == direct.count()
    assert j.filter(F.abs(F.col("m") - F.col("d")) > 1e-9).count() == 0


def test_truth_has_24_rows_per_zone_day(spark, data_dir):
    t = truth.hourly_truth(spark, f"{data_dir}/odd")
    per = t.groupBy("zone", F.to_date("valid_ts_utc")).count()
    assert per.count() > 0 and per.filter("count != 24").count() == 0
