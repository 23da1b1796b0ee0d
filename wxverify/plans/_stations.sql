-- with: zone_list
-- Every zone with its station code (icao without its leading 'K', else NULL).
SELECT CASE WHEN starts_with(icao, 'K') THEN substr(icao, 2) END AS station, zone, c_region, icao FROM zone_list
