-- with: readings, stations, unified
WITH hours AS (
  SELECT unnest(generate_series(TIMESTAMP '2026-02-26 00:00', TIMESTAMP '2026-03-13 23:00', INTERVAL 1 HOUR)) AS valid_ts
), asked AS (
  SELECT zone, station, t AS tolerance_min FROM stations, (SELECT unnest([5, 30, 90, 180]) AS t)
), nearest AS (
  SELECT zone, tolerance_min, valid_ts, tmpf, abs(epoch(ts) - epoch(valid_ts)) / 60 AS distance
  FROM asked a, hours h, readings r
  WHERE r.station = a.station AND r.tmpf IS NOT NULL AND abs(epoch(ts) - epoch(valid_ts)) <= tolerance_min * 60
  QUALIFY row_number() OVER (PARTITION BY zone, tolerance_min, valid_ts ORDER BY distance, ts, tmpf) = 1
), scored AS (
  SELECT n.zone, tolerance_min, avg(abs(forecast_tmpf - tmpf)) FILTER (source = 'noaa') AS mae_noaa,
         avg(abs(forecast_tmpf - tmpf)) FILTER (source = 'vendor') AS mae_vendor
  FROM nearest n JOIN unified u ON u.zone = n.zone AND u.valid_ts = n.valid_ts
  WHERE u.valid_ts >= u.snapshot_ts AND u.valid_ts < u.snapshot_ts + INTERVAL 168 HOUR GROUP BY n.zone, tolerance_min
), filled AS (
  SELECT zone, tolerance_min, count(*) AS n, avg(distance) AS d FROM nearest GROUP BY zone, tolerance_min
)
SELECT a.zone, a.tolerance_min, coalesce(n, 0) AS hours_filled, d AS mean_distance_min, mae_noaa, mae_vendor
FROM asked a LEFT JOIN filled f ON f.zone = a.zone AND f.tolerance_min = a.tolerance_min
LEFT JOIN scored s ON s.zone = a.zone AND s.tolerance_min = a.tolerance_min
