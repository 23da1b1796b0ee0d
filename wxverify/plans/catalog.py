"""Named reports: every query a user can run by name over a data root.

``REPORTS[name](spark, root)`` returns the report as a DataFrame.
"""

from __future__ import annotations

from wxverify.plans import analysis, captures, exports, feeds, history, ingest, nightly, quality, recovery, reports, scoring, truth

REPORTS = {
    "zones_load": truth.zones_load,
    "observations_parse": truth.observations_parse,
    "nearest_observation": truth.nearest_observation,
    "hourly_truth": truth.hourly_truth,
    "vendor_forecasts": scoring.vendor_forecasts,
    "unified_forecasts": scoring.unified_forecasts,
    "forecast_window_scan": scoring.forecast_window_scan,
    "score_detail": scoring.score_detail,
    "score_by_bucket": scoring.score_by_bucket,
    "daily_score": scoring.daily_score,
    "score_backfill": scoring.score_backfill,
    "scores_upsert": scoring.scores_upsert,
    "history_scan": history.history_scan,
    "latest_forecast": history.latest_forecast,
    "revised_hours": history.revised_hours,
    "drift_vs_latest": history.drift_vs_latest,
    "drift_by_lead": history.drift_by_lead,
    "forecast_drift": history.forecast_drift,
    "snapshot_catalog": history.snapshot_catalog,
    "zone_summary": history.zone_summary,
    "global_summary": history.global_summary,
    "forecast_trajectories": history.forecast_trajectories,
    "current_conditions": history.current_conditions,
    "forecast_stability": history.forecast_stability,
    "stability_by_leadtime": history.stability_by_leadtime,
    "snapshot_cadence": history.snapshot_cadence,
    "location_audit": history.location_audit,
    "feed_freshness": history.feed_freshness,
    "duplicate_snapshot_audit": history.duplicate_snapshot_audit,
    "approx_zone_activity": history.approx_zone_activity,
    "latest_scores": reports.latest_scores,
    "pooled_accuracy": reports.pooled_accuracy,
    "trailing_mae": reports.trailing_mae,
    "mae_pivot": reports.mae_pivot,
    "source_head_to_head": reports.source_head_to_head,
    "sample_size_grade": reports.sample_size_grade,
    "weekly_sample_grade": reports.weekly_sample_grade,
    "unit_drift_alarm": reports.unit_drift_alarm,
    "zone_source_leaderboard": reports.zone_source_leaderboard,
    "score_history_audit": reports.score_history_audit,
    "bad_score_streaks": reports.bad_score_streaks,
    "error_drilldown": analysis.error_drilldown,
    "error_by_hour_of_day": analysis.error_by_hour_of_day,
    "error_by_lead_hour": analysis.error_by_lead_hour,
    "approx_error_quantiles": analysis.approx_error_quantiles,
    "bias_correction_fit": analysis.bias_correction_fit,
    "bias_corrected_scores": analysis.bias_corrected_scores,
    "source_difference_test": analysis.source_difference_test,
    "vendor_timezone_check": analysis.vendor_timezone_check,
    "backfill_gaps": quality.backfill_gaps,
    "ingest_coverage": quality.ingest_coverage,
    "station_feed_health": quality.station_feed_health,
    "vendor_capture_coverage": quality.vendor_capture_coverage,
    "capture_dedupe": captures.capture_dedupe,
    "capture_select": captures.capture_select,
    "snapshot_ingest": ingest.snapshot_ingest,
    "snapshot_ingest_rejects": ingest.snapshot_ingest_rejects,
    "history_compact": exports.history_compact,
    "sql_views": exports.sql_views,
    "zone_report_export": exports.zone_report_export,
    "zones_rejects": truth.zones_rejects,
    "observations_quarantine": truth.observations_quarantine,
    "hourly_detail_store": scoring.hourly_detail_store,
    "skipped_days": scoring.skipped_days,
    "skill_vs_persistence": analysis.skill_vs_persistence,
    "worst_errors": analysis.worst_errors,
    "revision_skill": analysis.revision_skill,
    "nightly_refresh": nightly.nightly_refresh,
    "nightly_refresh_store": nightly.nightly_refresh_store,
    "vendor_day_recovery": recovery.vendor_day_recovery,
    "archive_backfill": recovery.archive_backfill,
    "next_day_trial": feeds.next_day_trial,
    "replacement_feed": feeds.replacement_feed,
    "outlook_error_band": feeds.outlook_error_band,
    "vendor_refresh_skill": feeds.vendor_refresh_skill,
    "station_bias_check": feeds.station_bias_check,
    "source_blend": analysis.source_blend,
    "truth_window_study": analysis.truth_window_study,
    "history_runs": exports.history_runs,
    "error_quantile_trend": analysis.error_quantile_trend,
    "vendor_unit_check": analysis.vendor_unit_check,
}
