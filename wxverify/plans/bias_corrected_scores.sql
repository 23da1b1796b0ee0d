-- with: fit
SELECT d.zone, d.source, d.bucket, count(*)::BIGINT AS n, avg(d.abs_error) AS mae_raw,
       avg(abs(f.intercept + f.slope * d.forecast_tmpf - d.tmpf_observed)) AS mae_corrected,
       avg(d.abs_error) - avg(abs(f.intercept + f.slope * d.forecast_tmpf - d.tmpf_observed)) AS gain
FROM detail d JOIN fit f ON d.zone = f.zone AND d.source = f.source AND d.bucket = f.bucket
WHERE d.asos_date >= '2026-03-08'
GROUP BY d.zone, d.source, d.bucket
