-- with: zone_list, history
SELECT timezone('UTC', snapshot_ts) AS snapshot_ts_utc, timezone('UTC', valid_ts) AS valid_ts_utc,
       location_name AS zone, temp_f AS forecast_tmpf, 'noaa' AS source
FROM history
WHERE CAST(snapshot_ts AS DATE) BETWEEN DATE '2026-02-28' AND DATE '2026-03-09'
  AND CAST(valid_ts AS DATE) = DATE '2026-03-08'
  AND location_name IN (SELECT zone FROM zone_list) AND temp_f IS NOT NULL
