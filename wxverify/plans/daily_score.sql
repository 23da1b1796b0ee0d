-- with: detail
SELECT asos_date, zone, source, bucket, count(*)::BIGINT AS n, avg(abs_error) AS mae, avg(error) AS bias,
       sqrt(avg(error * error)) AS rmse, max(abs_error) AS max_abs_error
FROM detail WHERE bucket IS NOT NULL AND asos_date = '2026-03-08'
GROUP BY asos_date, zone, source, bucket
