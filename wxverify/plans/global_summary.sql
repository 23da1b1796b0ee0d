SELECT count(DISTINCT snapshot_ts_utc)::BIGINT AS n_snapshots_total, count(DISTINCT location_name)::BIGINT AS n_zones,
       min(snapshot_ts_utc) AS first_snap, max(snapshot_ts_utc) AS last_snap,
       coalesce(list_sort(list(DISTINCT location_name) FILTER (WHERE location_name IS NOT NULL)), []) AS zones,
       CASE WHEN list_contains(list(DISTINCT location_name), 'DCA') THEN 'DCA'
            ELSE list_sort(list(DISTINCT location_name) FILTER (WHERE location_name IS NOT NULL))[1] END AS default_zone
FROM forecast_hourly
