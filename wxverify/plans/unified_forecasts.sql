-- with: unified
SELECT timezone('UTC', snapshot_ts) AS snapshot_ts_utc, timezone('UTC', valid_ts) AS valid_ts_utc, zone,
       forecast_tmpf, source
FROM unified
