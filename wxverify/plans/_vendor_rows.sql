-- with: zone_list
-- Vendor lines of morning files, mapped to zones and placed in UTC (naive), all series.
SELECT capture_date, c_weather_source, zone, value,
       CASE WHEN u_next - u = INTERVAL 2 HOUR THEN NULL
            WHEN timezone('UTC', timezone('America/New_York', l)) IS NULL THEN NULL
            WHEN timezone('America/New_York', timezone('UTC', u)) <> l THEN date_trunc('hour', u)
            ELSE u END AS valid_ts
FROM (
  SELECT *, timezone('UTC', timezone('America/New_York', l)) AS u,
            timezone('UTC', timezone('America/New_York', l + INTERVAL 1 HOUR)) AS u_next
  FROM (
    SELECT p.*, CAST(local_day AS TIMESTAMP) + to_days(CASE WHEN h = 24 THEN 1 ELSE 0 END) + to_hours(h % 24) AS l
    FROM (
      SELECT CAST(regexp_extract(capture_file, '^([0-9]{4}-[0-9]{2}-[0-9]{2})\.csv$', 1) AS DATE) AS capture_date,
             c_weather_source, z.zone,
             CASE WHEN regexp_full_match(trim(d_temp), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
                  THEN CAST(try_strptime(trim(d_temp), '%m/%d/%Y') AS DATE) END AS local_day,
             CASE WHEN regexp_full_match(trim(h_temp), '[+-]?[0-9]+') THEN TRY_CAST(trim(h_temp) AS BIGINT) END AS h,
             CASE WHEN isfinite(TRY_CAST(trim(q_temp) AS DOUBLE)) THEN TRY_CAST(trim(q_temp) AS DOUBLE) END AS value
      FROM (SELECT DISTINCT * FROM vendor_capture WHERE regexp_full_match(capture_file, '[0-9]{4}-[0-9]{2}-[0-9]{2}\.csv')) v
      JOIN (SELECT c_region, arg_max(zone, last_ord) AS zone FROM zone_list GROUP BY c_region) z ON z.c_region = v.c_region
    ) p
    WHERE local_day IS NOT NULL AND h IS NOT NULL AND value IS NOT NULL
  )
)
