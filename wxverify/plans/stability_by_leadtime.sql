-- with: stability
SELECT location_name, CAST(floor(max_leadtime / 6) * 6 AS INTEGER) AS leadtime_bucket,
       avg(temp_spread) AS avg_temp_spread, avg(precip_spread) AS avg_precip_spread,
       avg(wind_spread) AS avg_wind_spread, count(*)::BIGINT AS n
FROM stability WHERE max_leadtime >= 0
GROUP BY location_name, CAST(floor(max_leadtime / 6) * 6 AS INTEGER)
