-- with: detail
SELECT zone, source, CAST(hour(valid_ts) AS INTEGER) AS hour_utc, count(*)::BIGINT AS n, avg(error) AS bias,
       avg(abs_error) AS mae, max(abs_error) AS max_abs_error,
       CASE WHEN sum(abs_error) <> 0 THEN max(abs_error) / sum(abs_error) END AS max_share
FROM detail WHERE bucket IS NOT NULL GROUP BY zone, source, hour(valid_ts)
