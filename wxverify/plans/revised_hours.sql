-- with: revised
SELECT location_name, timezone('UTC', valid_ts) AS valid_ts_utc, timezone('UTC', snapshot_ts) AS snapshot_ts_utc, temp_f
FROM revised
