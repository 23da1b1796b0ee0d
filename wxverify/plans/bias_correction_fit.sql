-- with: fit
SELECT f.zone, f.source, f.bucket, f.n, f.slope, f.intercept,
       avg(abs(d.tmpf_observed - (f.intercept + f.slope * d.forecast_tmpf))) AS train_mae
FROM fit f JOIN detail d ON d.zone = f.zone AND d.source = f.source AND d.bucket = f.bucket
WHERE d.asos_date < '2026-03-08'
GROUP BY f.zone, f.source, f.bucket, f.n, f.slope, f.intercept
