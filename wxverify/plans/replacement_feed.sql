-- with: public_at_commit
SELECT strftime(issue_date, '%Y-%m-%d') || '.csv' AS capture_file, c_region::BIGINT AS c_region,
       strftime(CASE WHEN hour(l) = 0 THEN l - INTERVAL 1 DAY ELSE l END, '%-m/%-d/%Y') AS d_temp,
       CASE WHEN hour(l) = 0 THEN 24 ELSE hour(l) END::INTEGER AS h_temp, (forecast_tmpf - 32) * 5 / 9 AS q_temp, 4 AS c_weather_source
FROM (SELECT *, timezone('America/New_York', timezone('UTC', valid_ts)) AS l FROM public_at_commit) p
JOIN (SELECT c_region, arg_max(zone, last_ord) AS zone FROM zone_list GROUP BY c_region) z ON z.zone = p.zone
WHERE issue_date >= DATE '2026-02-26'
