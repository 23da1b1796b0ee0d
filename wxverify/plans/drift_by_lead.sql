-- with: revised
SELECT location_name, bucket, count(*)::BIGINT AS n, avg(d) AS mean_drift, avg(abs(d)) AS mean_abs_drift,
       max(abs(d)) AS max_abs_drift
FROM (
  SELECT location_name, temp_f - latest_temp_f AS d,
         CASE WHEN lt >= 0 AND lt < 6 THEN '0-6h' WHEN lt >= 6 AND lt < 24 THEN '6-24h'
              WHEN lt >= 24 AND lt < 48 THEN '24-48h' WHEN lt >= 48 AND lt < 72 THEN '48-72h'
              WHEN lt >= 72 AND lt < 168 THEN '72-168h' END AS bucket
  FROM (SELECT *, (epoch_us(valid_ts) - epoch_us(snapshot_ts)) / 3600000000.0 AS lt FROM revised WHERE NOT newest)
) WHERE d IS NOT NULL AND bucket IS NOT NULL
GROUP BY location_name, bucket
