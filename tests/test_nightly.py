"""The nightly run, recovered vendor files and stored summaries against plain rules, on samples and made-up rows."""

import datetime as dt
import math
from collections import defaultdict

from pyspark.sql import functions as F

from tests import comparing
from wxverify.operators import detail, runs, scores, scoring
from wxverify.operators import truth as truth_ops
from wxverify.plans import analysis, exports, ingest, inputs, nightly, recovery
from wxverify.schemas import DELIVERIES, FORECAST_HOURLY, LANDED_FILES, SCORE_DETAIL
from wxverify.sources import captures
from wxverify.sources.sinks import merge_scores

NIGHT = dt.datetime(2026, 3, 2, 15)


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_nightly_run_equals_its_parts_and_a_second_run_changes_nothing(spark, data_dir, scratch):
    root = f"{data_dir}/sf0.001"
    nightly.run_nightly_refresh(spark, root, scratch)
    first = rows(nightly.read_store(spark, scratch))
    new = ingest.snapshot_ingest(spark, root)
    old = inputs.history(spark, root).join(new.select("location_name", "snapshot_ts_utc").distinct(), ["location_name", "snapshot_ts_utc"], "left_anti")
    zl = inputs.zone_list(spark, root)
    forecasts = scoring.unified_forecasts(scoring.public_forecasts(old.unionByName(new), zl), inputs.vendor_forecasts(spark, root, zl))
    scored = scoring.score_by_bucket(scoring.score_detail(forecasts, inputs.hourly_truth(spark, root)))
    want = rows(merge_scores(inputs.score_history(spark, root), scored))
    stored = rows(spark.read.parquet(f"{scratch}/daily_by_bucket").select("asos_date", "zone", "source", "bucket", "n", "mae", "bias", "rmse", "max_abs_error").withColumn("asos_date", F.col("asos_date").cast("string")))
    assert stored and comparing.same_rows(stored, want)
    assert comparing.same_rows(rows(nightly.nightly_refresh(spark, root)), rows(scores.pooled_accuracy(merge_scores(inputs.score_history(spark, root), scored))))
    nightly.run_nightly_refresh(spark, root, scratch)
    assert comparing.same_rows(rows(nightly.read_store(spark, scratch)), first)


def csv(*lines: str, end: str = "\n", mark: str = "") -> bytearray:
    return bytearray((mark + end.join(lines)).encode())


def test_recovered_days(spark, data_dir, scratch):
    """Made-up exports: reordered and quoted columns, both line ends, a byte-order mark, and a day only the mailbox has."""
    zone = inputs.zone_list(spark, f"{data_dir}/sf0.001").where("c_region IS NOT NULL").first()
    line = f"3/2/2026,16,10,{zone.c_region},4"
    head = "D_TEMP,H_TEMP,Q_TEMP,C_REGION,C_WEATHER_SOURCE"
    landed = [
        ("a.csv", NIGHT, csv("nothing")),
        ("a.csv", NIGHT + dt.timedelta(hours=1), csv(head, line, line, f"{line} ", "3/2/2026,17,10,x,4", f"3/2/2026,17,10,{zone.c_region},4.5", end="\r\n", mark="﻿")),
        ("b.csv", NIGHT + dt.timedelta(days=1), csv(f'NOTE,{head.replace("D_TEMP,", "")},D_TEMP', f'"one, ""two""",5,20,{zone.c_region},4,3/3/2026', "")),
        ("c.csv", NIGHT + dt.timedelta(days=2), csv("D_TEMP,H_TEMP", "3/4/2026,5")),
    ]
    mail = lambda day, name: (day, dt.datetime(2026, 3, day, 8), "Forecast Export", "FX-robot@vendor-desk.example", [(name, csv(head, f"3/{day}/2026,5,30,{zone.c_region},4"))])
    spark.createDataFrame(landed, LANDED_FILES).write.parquet(f"{scratch}/landed_files.parquet")
    spark.createDataFrame([mail(4, "x.csv"), mail(5, "x.CSV"), mail(6, "x.txt")], DELIVERIES).write.parquet(f"{scratch}/deliveries.parquet")
    spark.read.parquet(f"{data_dir}/sf0.001/zones.parquet").write.parquet(f"{scratch}/zones.parquet")
    got = sorted((r.snapshot_ts_utc.day, r.valid_ts_utc.hour, r.forecast_tmpf, r.origin) for r in recovery.vendor_day_recovery(spark, scratch).collect())
    assert got == [(2, 21, 50.0, "share"), (2, 21, 50.0, "share"), (3, 10, 68.0, "share"), (5, 10, 86.0, "mail")]


def test_sightings_that_tie_are_ordered_by_content(spark):
    files = [("a", NIGHT, bytearray(b)) for b in (b"2", b"1", b"2", b"3")] + [("b", NIGHT, bytearray(b"3"))]
    got = captures.capture_dedupe(spark.createDataFrame(files, LANDED_FILES)).collect()
    assert sorted((r.path, r.action) for r in got) == [("a", "copy")] * 4 + [("b", "skip")]


def test_runs_give_back_the_history(spark, data_dir, scratch):
    root = f"{data_dir}/odd"
    told = exports.run_history_runs(spark, root, scratch)
    assert told["rows_after"] < told["rows_before"]
    stored, snapshots = (spark.read.parquet(f"{scratch}/{name}") for name in ("runs", "snapshots"))
    back, whole = runs.expanded_runs(stored, snapshots), exports.history_compact(spark, root)
    assert back.count() == whole.count() and back.exceptAll(whole).isEmpty()


def _issues(spark, issues):
    """A made-up history: for each issue its time and the temperature of each target hour it has."""
    rows = [(at, "A", 1.0, 2.0, valid, 0, valid, 0, temp, None, None, None, None) for at, told in issues for valid, temp in told.items()]
    return spark.createDataFrame(rows, FORECAST_HOURLY)


def test_runs_end_where_an_issue_lacks_the_hour(spark):
    hour = lambda h: dt.datetime(2026, 3, 1) + dt.timedelta(hours=h)
    # Targets before the issue, between whole hours and far ahead are unusual, and the last is no different.
    targets = [hour(1), hour(5), hour(5.5), hour(400)]
    lacking = {3: hour(5), 4: hour(5.5), 5: hour(400), 6: hour(1)}
    issues = [(hour(i + 0.25), {t: None if i < 2 else 50.0 for t in targets if lacking.get(i) != t}) for i in range(9)]
    want = set()
    for t in targets:
        run = []
        for at, told in [*issues, (None, {})]:
            if run and (t not in told or told[t] != run[0][1]):
                want.add((t, run[0][0], run[-1][0], len(run), run[0][1]))
                run = []
            run += [(at, told[t])] if t in told else []
    got = runs.history_runs(_issues(spark, issues)).collect()
    assert len(got) == len(want) == 12
    assert {(r.valid_ts_utc, r.first_snapshot_ts_utc, r.last_snapshot_ts_utc, r.n_issues, r.temp_f) for r in got} == want


def test_runs_join_no_forecast_values(spark):
    start = dt.datetime(2026, 3, 1)
    plans = [runs.history_runs(_issues(spark, [(start, {start: 50.0})]))._jdf.queryExecution().optimizedPlan()]
    joins = []
    while plans:
        plan = plans.pop()
        plans += [plan.children().apply(i) for i in range(plan.children().size())]
        joins += [plan.output().mkString(",")] if plan.nodeName() == "Join" else []
    assert joins and not [j for j in joins if "temp_f" in j or "values" in j]


def test_nearest_reading_at_any_tolerance(spark):
    start = dt.datetime(2026, 3, 1)
    readings = [("A", start + dt.timedelta(minutes=m), t) for m, t in ((0, None), (5, 1.0), (95, 2.0), (95, 1.5), (245, 3.0), (600, 4.0))]
    df = spark.createDataFrame(readings, "station string, ts timestamp, tmpf double")
    for tolerance in (5, 30, 90, 180):
        want = {}
        for hour in (start + dt.timedelta(hours=h) for h in range(-4, 15)):
            near = [(abs(ts - hour), ts, t) for _, ts, t in readings if t is not None and abs(ts - hour) <= dt.timedelta(minutes=tolerance)]
            if near:
                want[hour] = min(near)[2]
        got = truth_ops.nearest_observation(df, tolerance).where("tmpf IS NOT NULL").collect()
        assert {r.hour_ts: r.tmpf for r in got} == want


def pairs(spark, errors):
    """Made-up scored pairs from (date, source, forecast, observed)."""
    day = lambda d: dt.datetime.fromisoformat(d)
    made = [(d, day(d) + dt.timedelta(hours=i % 24), "Z", s, day(d), 1.0, "0-6h", f, o, f - o, abs(f - o)) for i, (d, s, f, o) in enumerate(errors)]
    return spark.createDataFrame(made, SCORE_DETAIL)


def test_blend_stays_between_its_sources(spark):
    def weight(noaa, vendor):
        both = [(d, s, f, 50.0) for d in ("2026-03-01", "2026-03-09") for s, f in (("noaa", noaa), ("vendor", vendor))]
        same_hour = pairs(spark, both).withColumn("valid_ts_utc", F.to_timestamp("asos_date"))
        r = detail.source_blend(same_hour, "2026-03-08").first()
        assert r.mae_blend <= max(r.mae_noaa, r.mae_vendor)
        return r.weight

    assert weight(51.0, 55.0) == 1.0
    assert weight(55.0, 51.0) == 0.0
    assert weight(49.0, 53.0) == 0.75
    assert weight(52.0, 52.0) == 0.5


def test_error_quantiles_of_trailing_weeks(spark, scratch):
    errors = [(f"2026-03-{d:02d}", "noaa", 50.0 + (i * 7919 % 3001) / 100, 50.0) for d in (1, 3, 7, 8, 20) for i in range(3000)]
    old = pairs(spark, [("2026-03-03", "noaa", 500.0, 50.0), *errors])
    analysis.store_error_sketches(old, scratch)
    analysis.store_error_sketches(pairs(spark, errors).where("asos_date = '2026-03-03'"), scratch)
    by_day = defaultdict(list)
    for day, _, forecast, observed in errors:
        by_day[day].append(abs(forecast - observed))
    got = analysis.read_quantile_trend(spark, scratch).collect()
    assert {r.asos_date for r in got} == set(by_day)
    for r in got:
        first = (dt.date.fromisoformat(r.asos_date) - dt.timedelta(days=6)).isoformat()
        window = sorted(e for day, held in by_day.items() if first <= day <= r.asos_date for e in held)
        assert r.n == len(window)
        for value, share in ((r.p50, 0.5), (r.p90, 0.9), (r.p99, 0.99)):
            rank = math.ceil(share * len(window))
            slack = math.ceil(0.01 * len(window))
            assert window[max(0, rank - slack - 1)] <= value <= window[min(len(window), rank + slack) - 1]
