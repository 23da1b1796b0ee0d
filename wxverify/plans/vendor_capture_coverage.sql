-- with: zone_list
SELECT capture_file, c_region, count(*)::BIGINT AS lines,
       count(*) FILTER (WHERE c_weather_source = 4)::BIGINT AS forecast_lines,
       count(*) FILTER (WHERE c_weather_source = 4
           AND regexp_full_match(trim(d_temp), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') AND try_strptime(trim(d_temp), '%m/%d/%Y') IS NOT NULL
           AND regexp_full_match(trim(h_temp), '[+-]?[0-9]+') AND isfinite(TRY_CAST(trim(q_temp) AS DOUBLE)))::BIGINT AS usable_lines,
       c_region IN (SELECT c_region FROM zone_list) AS mapped
FROM vendor_capture GROUP BY capture_file, c_region
