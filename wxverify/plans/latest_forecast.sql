-- with: history
SELECT location_name, timezone('UTC', snapshot_ts) AS snapshot_ts_utc, timezone('UTC', valid_ts) AS valid_ts_utc,
       hour_offset, temp_f, precip_prob_pct, cloud_cover_pct,
       CAST(round(CAST(wind_speed_mph AS DECIMAL(18, 6)), 1) AS DOUBLE) AS wind_mph, wind_dir_deg
FROM history h
WHERE snapshot_ts = (SELECT max(snapshot_ts) FROM history h2 WHERE h2.location_name = h.location_name)
