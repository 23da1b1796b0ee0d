-- with: readings
SELECT station, timezone('UTC', hour_ts) AS hour_ts, CASE WHEN tmpf IS NOT NULL THEN tmpf END AS tmpf,
       CAST(CASE WHEN tmpf IS NOT NULL THEN off_min END AS BIGINT) AS obs_minute_offset, n AS n_obs_in_window
FROM (
  SELECT station, hour_ts, tmpf, (epoch(ts) - epoch(hour_ts)) // 60 AS off_min,
         count(*) OVER (PARTITION BY station, hour_ts)::BIGINT AS n,
         row_number() OVER (PARTITION BY station, hour_ts ORDER BY tmpf IS NULL, abs(epoch(ts) - epoch(hour_ts)), ts, tmpf) AS rn
  FROM (SELECT r.*, unnest([date_trunc('hour', ts), date_trunc('hour', ts) + INTERVAL 1 HOUR]) AS hour_ts FROM readings r)
  WHERE abs(epoch(ts) - epoch(hour_ts)) <= 1800
) WHERE rn = 1
