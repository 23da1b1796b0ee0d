-- with: zone_list
SELECT location_name, count(*)::BIGINT AS rows,
       coalesce(location_name IN (SELECT zone FROM zone_list), false) AS in_zones
FROM forecast_hourly GROUP BY location_name ORDER BY rows DESC, location_name
