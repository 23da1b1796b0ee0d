-- with: readings, stations
-- Dense hourly truth (naive UTC), 2026-02-26 through 2026-03-13, day-bounded candidates.
SELECT g.valid_ts, g.zone, g.c_region, g.icao,
       CASE WHEN b.tmpf IS NOT NULL THEN b.tmpf END AS tmpf_observed,
       CASE WHEN b.tmpf IS NOT NULL THEN b.off_min END AS obs_minute_offset,
       coalesce(b.n, 0)::BIGINT AS n_obs_in_window
FROM (SELECT s.*, h.valid_ts FROM stations s,
        (SELECT unnest(generate_series(TIMESTAMP '2026-02-26 00:00', TIMESTAMP '2026-03-13 23:00', INTERVAL 1 HOUR)) AS valid_ts) h) g
LEFT JOIN (
  SELECT station, hour_ts, tmpf, off_min, n FROM (
    SELECT station, hour_ts, tmpf, (epoch(ts) - epoch(hour_ts)) // 60 AS off_min,
           count(*) OVER (PARTITION BY station, hour_ts) AS n,
           row_number() OVER (PARTITION BY station, hour_ts
                              ORDER BY tmpf IS NULL, abs(epoch(ts) - epoch(hour_ts)), ts, tmpf) AS rn
    FROM (SELECT r.*, unnest([date_trunc('hour', ts), date_trunc('hour', ts) + INTERVAL 1 HOUR]) AS hour_ts FROM readings r)
    WHERE abs(epoch(ts) - epoch(hour_ts)) <= 1800 AND CAST(ts AS DATE) = CAST(hour_ts AS DATE)
  ) WHERE rn = 1
) b ON b.station = g.station AND b.hour_ts = g.valid_ts
