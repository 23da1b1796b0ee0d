-- with: history
-- Distinct history rows of (location, target hour) pairs predicted by two or more snapshots.
SELECT h.*, l.latest_temp_f, h.snapshot_ts = l.last_snap AS newest
FROM history h
JOIN (SELECT location_name, valid_ts, max(snapshot_ts) AS last_snap, arg_max_null(temp_f, snapshot_ts) AS latest_temp_f,
             count(DISTINCT snapshot_ts) AS n
      FROM history GROUP BY location_name, valid_ts) l
  ON l.location_name = h.location_name AND l.valid_ts = h.valid_ts
WHERE l.n >= 2
