-- with: revised
SELECT location_name, timezone('UTC', valid_ts) AS valid_ts_utc, timezone('UTC', snapshot_ts) AS snapshot_ts_utc,
       hour_offset, temp_f, latest_temp_f, temp_f - latest_temp_f AS drift_f
FROM revised
