-- with: unified, truth
-- Scored pairs (naive UTC times).
SELECT strftime(f.valid_ts, '%Y-%m-%d') AS asos_date, f.valid_ts, f.zone, f.source, f.snapshot_ts,
       (epoch_us(f.valid_ts) - epoch_us(f.snapshot_ts)) / 3600000000.0 AS leadtime_h,
       CASE WHEN lt >= 0 AND lt < 6 THEN '0-6h' WHEN lt >= 6 AND lt < 24 THEN '6-24h'
            WHEN lt >= 24 AND lt < 48 THEN '24-48h' WHEN lt >= 48 AND lt < 72 THEN '48-72h'
            WHEN lt >= 72 AND lt < 168 THEN '72-168h' END AS bucket,
       f.forecast_tmpf, t.tmpf_observed, f.forecast_tmpf - t.tmpf_observed AS error,
       abs(f.forecast_tmpf - t.tmpf_observed) AS abs_error
FROM (SELECT *, (epoch_us(valid_ts) - epoch_us(snapshot_ts)) / 3600000000.0 AS lt FROM unified) f
JOIN truth t ON t.zone = f.zone AND t.valid_ts = f.valid_ts
WHERE t.tmpf_observed IS NOT NULL
