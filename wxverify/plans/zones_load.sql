-- with: zone_list
SELECT zone, c_region, icao, wban, lat, lon FROM zone_list ORDER BY ord
