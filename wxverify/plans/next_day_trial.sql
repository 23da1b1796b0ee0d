-- with: public_at_commit, vendor_rows, truth
WITH seen AS (
  SELECT zone, valid_ts, tmpf_observed AS o,
         CAST(timezone('America/New_York', timezone('UTC', valid_ts - INTERVAL 1 SECOND)) AS DATE) AS operating_day
  FROM truth WHERE tmpf_observed IS NOT NULL
), paid AS (
  SELECT zone, valid_ts, capture_date, avg(value * 9 / 5 + 32) AS v FROM vendor_rows
  WHERE c_weather_source = 4 AND valid_ts IS NOT NULL GROUP BY ALL
)
SELECT s.zone, s.operating_day, count(*) AS hours, max(o) AS observed_high, min(o) AS observed_low,
       max(p.forecast_tmpf) AS noaa_high, min(p.forecast_tmpf) AS noaa_low, max(v) AS vendor_high, min(v) AS vendor_low
FROM seen s
JOIN public_at_commit p ON p.zone = s.zone AND p.valid_ts = s.valid_ts AND p.issue_date = s.operating_day - 1
JOIN paid ON paid.zone = s.zone AND paid.valid_ts = s.valid_ts AND paid.capture_date = s.operating_day - 1
GROUP BY s.zone, s.operating_day
