-- with: zone_list, history
-- For each date, the public forecasts of the zone's newest snapshot at or before 14:00 UTC.
SELECT d.issue_date, h.location_name AS zone, h.snapshot_ts, h.valid_ts, h.temp_f AS forecast_tmpf
FROM history h JOIN (
  SELECT location_name, issue_date, max(snapshot_ts) AS snapshot_ts
  FROM history, (SELECT CAST(unnest(generate_series(TIMESTAMP '2026-02-24', TIMESTAMP '2026-03-13', INTERVAL 1 DAY)) AS DATE) AS issue_date)
  WHERE temp_f IS NOT NULL AND snapshot_ts <= issue_date + INTERVAL 14 HOUR
  GROUP BY location_name, issue_date
) d ON d.location_name = h.location_name AND d.snapshot_ts = h.snapshot_ts
WHERE h.temp_f IS NOT NULL AND h.location_name IN (SELECT zone FROM zone_list)
