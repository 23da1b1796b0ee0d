SELECT zone, avg(mae) AS mae_7d, count(*)::BIGINT AS n_days FROM score_history
WHERE source = 'noaa' AND bucket = '24-48h' AND asos_date BETWEEN '2026-02-21' AND '2026-02-28'
GROUP BY zone ORDER BY mae_7d, zone
