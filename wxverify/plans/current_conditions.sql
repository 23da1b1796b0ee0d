-- with: history
SELECT location_name, timezone('UTC', snapshot_ts) AS snapshot_ts_utc, timezone('UTC', valid_ts) AS valid_ts_utc,
       temp_f, precip_prob_pct, cloud_cover_pct, wind_speed_mph, wind_dir_deg
FROM (
  SELECT h.*, row_number() OVER (PARTITION BY location_name ORDER BY valid_ts) AS rn
  FROM history h
  WHERE snapshot_ts = (SELECT max(snapshot_ts) FROM history h2 WHERE h2.location_name = h.location_name)
) WHERE rn = 1
