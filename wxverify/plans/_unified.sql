-- with: zone_list, history, vendor_forecasts
-- Both sources' forecasts (naive UTC times).
SELECT snapshot_ts, valid_ts, location_name AS zone, temp_f AS forecast_tmpf, 'noaa' AS source
FROM history WHERE temp_f IS NOT NULL AND location_name IN (SELECT zone FROM zone_list)
UNION ALL
SELECT snapshot_ts, valid_ts, zone, forecast_tmpf, source FROM vendor_forecasts
