-- with: unified, detail
WITH stored AS (
  SELECT zone, bucket, error FROM detail WHERE source = 'noaa'
  UNION ALL
  SELECT zone, bucket, error FROM hourly_detail WHERE source = 'noaa' AND asos_date NOT IN (SELECT asos_date FROM detail)
), ranked AS (
  SELECT zone, bucket, error, row_number() OVER (PARTITION BY zone, bucket ORDER BY error) AS r, count(*) OVER (PARTITION BY zone, bucket) AS n
  FROM stored WHERE bucket IS NOT NULL
), band AS (
  SELECT zone, bucket, n, min(error) FILTER (r = (n + 9) // 10) AS e10, min(error) FILTER (r = (9 * n + 9) // 10) AS e90
  FROM ranked GROUP BY zone, bucket, n
), outlook AS (
  SELECT zone, valid_ts, snapshot_ts, forecast_tmpf, (epoch(valid_ts) - epoch(snapshot_ts)) / 3600 AS lead
  FROM unified WHERE source = 'noaa'
  QUALIFY snapshot_ts = max(snapshot_ts) OVER (PARTITION BY zone)
), labelled AS (
  SELECT *, CASE WHEN lead < 0 THEN NULL WHEN lead < 6 THEN '0-6h' WHEN lead < 24 THEN '6-24h' WHEN lead < 48 THEN '24-48h'
                 WHEN lead < 72 THEN '48-72h' WHEN lead < 168 THEN '72-168h' END AS bucket
  FROM outlook
)
SELECT o.zone, timezone('UTC', valid_ts) AS valid_ts_utc, timezone('UTC', snapshot_ts) AS snapshot_ts_utc, o.bucket, forecast_tmpf,
       coalesce(n, 0) AS n_errors, CASE WHEN n >= 30 THEN forecast_tmpf - e90 END AS low, CASE WHEN n >= 30 THEN forecast_tmpf - e10 END AS high
FROM labelled o LEFT JOIN band b ON b.zone = o.zone AND b.bucket = o.bucket
WHERE o.bucket IS NOT NULL
