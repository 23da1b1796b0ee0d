-- with: detail
SELECT asos_date, timezone('UTC', valid_ts) AS valid_ts_utc, zone, source, timezone('UTC', snapshot_ts) AS snapshot_ts_utc,
       leadtime_h, bucket, forecast_tmpf, tmpf_observed, error, abs_error
FROM detail
