-- with: readings, stations, truth, history
SELECT z.zone, z.asos_date, coalesce(r.c, 0)::BIGINT AS raw_readings, coalesce(t.c, 0)::BIGINT AS hours_filled,
       coalesce(f.c, 0)::BIGINT AS forecast_rows, coalesce(f.s, 0)::BIGINT AS forecast_snapshots
FROM (SELECT zone, strftime(d, '%Y-%m-%d') AS asos_date FROM (SELECT DISTINCT zone FROM stations),
        (SELECT unnest(generate_series(DATE '2026-02-26', DATE '2026-03-13', INTERVAL 1 DAY)) AS d)) z
LEFT JOIN (SELECT s.zone, strftime(r.ts, '%Y-%m-%d') AS asos_date, count(*) AS c FROM readings r JOIN stations s ON s.station = r.station GROUP BY ALL) r
  ON r.zone = z.zone AND r.asos_date = z.asos_date
LEFT JOIN (SELECT zone, strftime(valid_ts, '%Y-%m-%d') AS asos_date, count(*) AS c FROM truth WHERE tmpf_observed IS NOT NULL GROUP BY ALL) t
  ON t.zone = z.zone AND t.asos_date = z.asos_date
LEFT JOIN (SELECT location_name AS zone, strftime(valid_ts, '%Y-%m-%d') AS asos_date, count(*) AS c, count(DISTINCT snapshot_ts) AS s
           FROM history WHERE temp_f IS NOT NULL GROUP BY ALL) f
  ON f.zone = z.zone AND f.asos_date = z.asos_date
