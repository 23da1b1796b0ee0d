-- with: zone_list, truth
WITH lines AS (
  SELECT DISTINCT * FROM vendor_capture
  WHERE regexp_full_match(capture_file, '[0-9]{4}-[0-9]{2}-[0-9]{2}(_pm)?\.csv') AND c_weather_source = 4
), parsed AS (
  SELECT capture_file, z.zone, TRY_CAST(trim(h_temp) AS BIGINT) AS h, TRY_CAST(trim(q_temp) AS DOUBLE) * 9 / 5 + 32 AS f,
         CAST(CASE WHEN regexp_full_match(trim(d_temp), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN try_strptime(trim(d_temp), '%m/%d/%Y') END AS TIMESTAMP) AS d
  FROM lines v JOIN (SELECT c_region, arg_max(zone, last_ord) AS zone FROM zone_list GROUP BY c_region) z ON z.c_region = v.c_region
  WHERE regexp_full_match(trim(h_temp), '[0-9]+')
), placed AS (
  SELECT *, timezone('UTC', timezone('America/New_York', d + to_days(CASE WHEN h = 24 THEN 1 ELSE 0 END) + to_hours(h % 24))) AS valid_ts
  FROM parsed WHERE d IS NOT NULL AND f IS NOT NULL
), pairs AS (
  SELECT zone, valid_ts, avg(f) FILTER (NOT contains(capture_file, '_pm')) AS am, avg(f) FILTER (contains(capture_file, '_pm')) AS pm
  FROM placed WHERE CAST(valid_ts AS DATE) = CAST(substr(capture_file, 1, 10) AS DATE) + 1 GROUP BY zone, valid_ts
)
SELECT p.zone, count(*) AS n, avg(abs(am - tmpf_observed)) AS mae_am, avg(abs(pm - tmpf_observed)) AS mae_pm,
       avg(abs(am - tmpf_observed)) - avg(abs(pm - tmpf_observed)) AS gain
FROM pairs p JOIN truth t ON t.zone = p.zone AND t.valid_ts = p.valid_ts
WHERE am IS NOT NULL AND pm IS NOT NULL AND tmpf_observed IS NOT NULL
GROUP BY p.zone
