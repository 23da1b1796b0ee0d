-- with: detail, readings, stations
-- Bucket scores of every day in the period holding a readable reading of a configured station.
SELECT asos_date, zone, source, bucket, count(*)::BIGINT AS n, avg(abs_error) AS mae, avg(error) AS bias,
       sqrt(avg(error * error)) AS rmse, max(abs_error) AS max_abs_error
FROM detail
WHERE bucket IS NOT NULL AND asos_date BETWEEN '2026-02-26' AND '2026-03-13'
  AND asos_date IN (SELECT DISTINCT strftime(r.ts, '%Y-%m-%d') FROM readings r JOIN stations s ON s.station = r.station)
GROUP BY asos_date, zone, source, bucket
