-- with: detail
SELECT zone, source, CAST(floor(leadtime_h) AS INTEGER) AS lead_hour, count(*)::BIGINT AS n, avg(abs_error) AS mae,
       avg(error) AS bias, sqrt(avg(error * error)) AS rmse
FROM detail WHERE leadtime_h >= 0 AND leadtime_h < 168 GROUP BY zone, source, CAST(floor(leadtime_h) AS INTEGER)
