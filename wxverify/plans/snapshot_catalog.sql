-- with: history
SELECT timezone('UTC', snapshot_ts) AS snapshot_ts_utc, location_name, count(*)::BIGINT AS rows,
       timezone('UTC', min(valid_ts)) AS horizon_start, timezone('UTC', max(valid_ts)) AS horizon_end,
       min(temp_f) AS min_temp_f, max(temp_f) AS max_temp_f
FROM history GROUP BY snapshot_ts, location_name
