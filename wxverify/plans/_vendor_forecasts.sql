-- with: vendor_rows
-- Vendor forecasts (code 4, °C to °F) for UTC days C and C+1 of capture C; naive UTC times.
SELECT CAST(capture_date AS TIMESTAMP) + INTERVAL 14 HOUR AS snapshot_ts, valid_ts, zone,
       value * 9.0 / 5.0 + 32.0 AS forecast_tmpf, 'vendor' AS source
FROM vendor_rows
WHERE c_weather_source = 4 AND valid_ts IS NOT NULL
  AND CAST(valid_ts AS DATE) - capture_date BETWEEN 0 AND 1
