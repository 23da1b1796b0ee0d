"""Exports and views agree with the reports they are built from."""

import json

from wxverify.operators import history as hist
from wxverify.plans import exports, history, inputs, reports


def test_zone_report_matches_its_parts(spark, data_dir):
    root = f"{data_dir}/odd"
    rows = exports.zone_report_export(spark, root).collect()
    recs = {r.location_name: json.loads(r.report) for r in rows if r.section == "summary"}
    snapshots = {(r.location_name, r.snapshot_ts_utc) for r in inputs.history(spark, root).select("location_name", "snapshot_ts_utc").collect()}
    assert {(r.location_name, r.item) for r in rows if r.section == "trajectory"} == snapshots
    revised = {(r.location_name, r.valid_ts_utc) for r in history.revised_hours(spark, root).collect()}
    assert {(r.location_name, r.item) for r in rows if r.section == "revision"} == revised
    summary = {r.location_name: r for r in history.zone_summary(spark, root).collect()}
    assert set(recs) == set(summary)
    latest = {}
    for r in history.latest_forecast(spark, root).collect():
        latest[r.location_name] = latest.get(r.location_name, 0) + 1
    pooled = {}
    for r in reports.pooled_accuracy(spark, root).collect():
        pooled[r.zone] = pooled.get(r.zone, 0) + 1
    for loc, rec in recs.items():
        assert set(rec) == {"meta", "headline", "latest_curve", "stability", "accuracy"}
        assert rec["meta"]["n_snapshots"] == summary[loc].n_snapshots
        assert (rec["meta"]["median_gap_min"] is None) == (summary[loc].n_snapshots == 1)
        assert len(rec["latest_curve"]) == latest[loc]
        assert len(rec["accuracy"]) == pooled.get(loc, 0)
        assert "temp_f" in rec["headline"]  # NULL measures are written, not dropped


def test_views_count_their_sources(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    counts = {r.view_name: r.row_count for r in exports.sql_views(spark, root).collect()}
    h = inputs.history(spark, root)
    assert counts["forecast_hourly"] == h.count()
    assert counts["snapshots"] == hist.snapshot_catalog(h).count()
    assert counts["latest_forecast"] == hist.latest_forecast(h).count()
    assert counts["scores"] == inputs.score_history(spark, root).count()
    assert spark.sql("SELECT count(*) AS c FROM latest_forecast").first().c == counts["latest_forecast"]
