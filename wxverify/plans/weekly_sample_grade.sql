SELECT week_start, zone, source, bucket, total_obs, weighted_mae,
       CASE WHEN total_obs < 30 THEN 'insufficient' WHEN total_obs < 100 THEN 'usable'
            WHEN total_obs < 200 THEN 'serious' ELSE 'decisive' END AS grade,
       total_obs >= 30 AS shown
FROM (
  SELECT CAST(date_trunc('week', CAST(asos_date AS DATE)) AS DATE) AS week_start, zone, source, bucket,
         sum(n)::BIGINT AS total_obs, CASE WHEN sum(n) <> 0 THEN sum(mae * n) / sum(n) END AS weighted_mae
  FROM score_history GROUP BY ALL
)
