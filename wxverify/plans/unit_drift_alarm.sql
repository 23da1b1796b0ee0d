SELECT zone, source, asos_date, daily_mae, prev_date, prev_mae FROM (
  SELECT *, lag(asos_date) OVER (PARTITION BY zone, source ORDER BY asos_date) AS prev_date,
            lag(daily_mae) OVER (PARTITION BY zone, source ORDER BY asos_date) AS prev_mae
  FROM (SELECT zone, source, asos_date, CASE WHEN sum(n) <> 0 THEN sum(mae * n) / sum(n) END AS daily_mae
        FROM score_history GROUP BY zone, source, asos_date)
) WHERE daily_mae >= 40 AND (prev_date IS NULL OR prev_mae < 40)
