-- with: detail
WITH hours AS (
  SELECT zone, bucket, valid_ts, min(asos_date) < '2026-03-08' AS train, any_value(tmpf_observed) AS o,
         avg(forecast_tmpf) FILTER (source = 'noaa') AS p, avg(forecast_tmpf) FILTER (source = 'vendor') AS v
  FROM detail WHERE bucket IS NOT NULL GROUP BY zone, bucket, valid_ts
  HAVING count(*) FILTER (source = 'noaa') > 0 AND count(*) FILTER (source = 'vendor') > 0
), fit AS (
  SELECT zone, bucket, count(*) AS n_train,
         CASE WHEN sum((p - v) * (p - v)) = 0 THEN 0.5
              ELSE greatest(0.0, least(1.0, sum((p - v) * (o - v)) / sum((p - v) * (p - v)))) END AS weight
  FROM hours WHERE train GROUP BY zone, bucket
)
SELECT h.zone, h.bucket, n_train, count(*) AS n_test, weight, avg(abs(p - o)) AS mae_noaa, avg(abs(v - o)) AS mae_vendor,
       avg(abs(weight * p + (1 - weight) * v - o)) AS mae_blend
FROM hours h JOIN fit f ON f.zone = h.zone AND f.bucket = h.bucket
WHERE NOT train GROUP BY h.zone, h.bucket, n_train, weight
