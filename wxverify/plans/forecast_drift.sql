-- with: history
SELECT location_name, timezone('UTC', snapshot_ts) AS snapshot_ts_utc, hour_offset, temp_f, precip_prob_pct,
       cloud_cover_pct, CAST(round(CAST(wind_speed_mph AS DECIMAL(18, 6)), 1) AS DOUBLE) AS wind_mph
FROM history WHERE valid_ts = TIMESTAMP '2026-03-10 18:00:00'
ORDER BY location_name, snapshot_ts
