-- with: history
SELECT location_name, timezone('UTC', snapshot_ts) AS snapshot_ts_utc, timezone('UTC', valid_ts) AS valid_ts_utc,
       temp_f, precip_prob_pct
FROM history ORDER BY location_name, snapshot_ts, valid_ts
