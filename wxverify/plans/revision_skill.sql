WITH issues AS (
  SELECT zone, source, valid_ts_utc, snapshot_ts_utc, avg(forecast_tmpf) AS f, avg(abs_error) AS e
  FROM (SELECT DISTINCT * FROM hourly_detail) GROUP BY ALL
), pairs AS (
  SELECT *, (epoch_us(valid_ts_utc) - epoch_us(snapshot_ts_utc)) / 3600000000.0 AS lt,
         lag(f) OVER w AS old_f, lag(e) OVER w AS old_e
  FROM issues WINDOW w AS (PARTITION BY zone, source, valid_ts_utc ORDER BY snapshot_ts_utc)
)
SELECT zone, source,
       CASE WHEN lt < 6 THEN '0-6h' WHEN lt < 24 THEN '6-24h' WHEN lt < 48 THEN '24-48h'
            WHEN lt < 72 THEN '48-72h' ELSE '72-168h' END AS bucket,
       count(*)::BIGINT AS n_issues, count_if(f <> old_f)::BIGINT AS n_revised,
       count_if(f <> old_f AND e < old_e)::BIGINT AS n_closer, count_if(f <> old_f AND e > old_e)::BIGINT AS n_farther,
       avg(old_e - e) AS mean_gain
FROM pairs WHERE old_e IS NOT NULL AND lt >= 0 AND lt < 168 GROUP BY ALL
