-- with: readings, stations
SELECT strftime(d, '%Y-%m-%d') AS asos_date
FROM (SELECT unnest(generate_series(DATE '2026-02-26', DATE '2026-03-13', INTERVAL 1 DAY)) AS d)
WHERE strftime(d, '%Y-%m-%d') NOT IN (
  SELECT DISTINCT strftime(r.ts, '%Y-%m-%d') FROM readings r JOIN stations s ON s.station = r.station)
