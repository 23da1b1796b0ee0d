-- with: vendor_rows, truth
SELECT s.shift_h, count(p.a)::BIGINT AS n, avg(abs(p.a - p.o)) AS mae
FROM (SELECT CAST(unnest(range(-3, 4)) AS INTEGER) AS shift_h) s
LEFT JOIN (
  SELECT sh AS shift_h, v.value AS a, t.tmpf_observed AS o
  FROM (SELECT *, unnest(range(-3, 4)) AS sh FROM vendor_rows WHERE c_weather_source = 1 AND valid_ts IS NOT NULL) v
  JOIN truth t ON t.zone = v.zone AND t.valid_ts = v.valid_ts + to_hours(v.sh)
  WHERE t.tmpf_observed IS NOT NULL
) p ON p.shift_h = s.shift_h
GROUP BY s.shift_h
