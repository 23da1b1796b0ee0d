SELECT zone, source, bucket, sum(n)::BIGINT AS total_obs, count(DISTINCT asos_date)::BIGINT AS days,
       CASE WHEN sum(n) <> 0 THEN sum(mae * n) / sum(n) END AS weighted_mae,
       CASE WHEN sum(n) <> 0 THEN sum(bias * n) / sum(n) END AS weighted_bias,
       min(asos_date) AS first_date, max(asos_date) AS last_date
FROM score_history GROUP BY zone, source, bucket
