SELECT zone, source, bucket, min(asos_date) AS first_date, max(asos_date) AS last_date, count(*)::BIGINT AS days,
       max(worst) AS worst_mae
FROM (
  SELECT *, CAST(asos_date AS DATE) - CAST(row_number() OVER (PARTITION BY zone, source, bucket ORDER BY asos_date) AS INTEGER) AS island
  FROM (SELECT zone, source, bucket, asos_date, max(mae) AS worst FROM score_history WHERE mae > 5 GROUP BY ALL)
) GROUP BY zone, source, bucket, island HAVING count(*) >= 3
