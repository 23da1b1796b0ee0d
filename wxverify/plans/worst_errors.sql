-- with: detail
SELECT zone, source, rank, asos_date, timezone('UTC', valid_ts) AS valid_ts_utc, timezone('UTC', snapshot_ts) AS snapshot_ts_utc,
       leadtime_h, bucket, forecast_tmpf, tmpf_observed, error, abs_error
FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY zone, source ORDER BY abs_error DESC, valid_ts, snapshot_ts, forecast_tmpf) AS INTEGER) AS rank
  FROM detail
) WHERE rank <= 10
