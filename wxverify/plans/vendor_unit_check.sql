-- with: zone_list, truth
WITH lines AS (
  SELECT DISTINCT * FROM vendor_capture WHERE regexp_full_match(capture_file, '[0-9]{4}-[0-9]{2}-[0-9]{2}(_pm)?\.csv')
), parsed AS (
  SELECT capture_file, c_weather_source, z.zone, TRY_CAST(trim(h_temp) AS BIGINT) AS h, TRY_CAST(trim(q_temp) AS DOUBLE) AS q,
         CAST(CASE WHEN regexp_full_match(trim(d_temp), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN try_strptime(trim(d_temp), '%m/%d/%Y') END AS TIMESTAMP) AS d
  FROM lines v JOIN (SELECT c_region, arg_max(zone, last_ord) AS zone FROM zone_list GROUP BY c_region) z ON z.c_region = v.c_region
  WHERE regexp_full_match(trim(h_temp), '[0-9]+')
), placed AS (
  SELECT *, timezone('UTC', timezone('America/New_York', d + to_days(CASE WHEN h = 24 THEN 1 ELSE 0 END) + to_hours(h % 24))) AS valid_ts
  FROM parsed WHERE d IS NOT NULL AND q IS NOT NULL
), told AS (
  SELECT capture_file, p.zone, c_weather_source, count(*) AS n, avg(abs(q - tmpf_observed)) AS mae_if_f, avg(abs(q * 9 / 5 + 32 - tmpf_observed)) AS mae_if_c
  FROM placed p JOIN truth t ON t.zone = p.zone AND t.valid_ts = p.valid_ts WHERE tmpf_observed IS NOT NULL GROUP BY ALL
)
SELECT *, CASE WHEN mae_if_f < mae_if_c THEN 'F' WHEN mae_if_c < mae_if_f THEN 'C' END AS unit,
       unit <> CASE WHEN c_weather_source IN (1, 2) THEN 'F' WHEN c_weather_source = 4 THEN 'C' END AS changed
FROM told
