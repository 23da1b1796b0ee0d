"""Approximate reports stay within their stated error of the exact answer."""

import math

from pyspark.sql import functions as F

from wxverify.plans import analysis, history, inputs


def test_error_quantiles_rank_within_one_percent(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    detail = inputs.bucketed_detail(spark, root)
    groups = {}
    for r in detail.select("zone", "source", "bucket", "abs_error").collect():
        groups.setdefault((r.zone, r.source, r.bucket), []).append(r.abs_error)
    got = {(r.zone, r.source, r.bucket): r for r in analysis.approx_error_quantiles(spark, root).collect()}
    assert set(got) == set(groups)
    for key, values in groups.items():
        values.sort()
        n = len(values)
        r = got[key]
        assert r.n == n and r.p50 <= r.p90 <= r.p99
        for p, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            exact_rank = math.ceil(p * n)
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks, f"{v} is not a value of {key}"
            assert min(abs(k - exact_rank) for k in ranks) <= max(1, 0.01 * n)


def test_zone_activity_within_five_percent(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    h = inputs.history(spark, root)
    exact = {
        r.location_name: r
        for r in h.groupBy("location_name").agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_distinct("snapshot_ts_utc").alias("s"),
            F.count_distinct("valid_ts_utc").alias("v"),
        ).collect()
    }
    got = {r.location_name: r for r in history.approx_zone_activity(spark, root).collect()}
    assert set(got) == set(exact)
    for k, e in exact.items():
        assert got[k].rows == e.rows
        assert abs(got[k].snapshots_approx - e.s) <= 0.05 * e.s
        assert abs(got[k].hours_approx - e.v) <= 0.05 * e.v
