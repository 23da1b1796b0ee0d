SELECT location_name, count(DISTINCT snapshot_ts_utc)::BIGINT AS n_snapshots, min(snapshot_ts_utc) AS first_snap,
       max(snapshot_ts_utc) AS last_snap, min(lat) AS lat, min(lon) AS lon
FROM forecast_hourly GROUP BY location_name
