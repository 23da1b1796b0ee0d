-- with: detail
SELECT timezone('UTC', valid_ts) AS valid_ts_utc, source, timezone('UTC', snapshot_ts) AS snapshot_ts_utc,
       leadtime_h, forecast_tmpf, tmpf_observed, error
FROM detail WHERE zone = 'HQXW' AND asos_date = '2026-03-08'
ORDER BY valid_ts, source, leadtime_h
