SELECT location_name, count(*)::BIGINT AS n_snapshots, count(gap)::BIGINT AS n_gaps,
       CAST(median(gap) AS DOUBLE) AS median_gap_min, max(gap)::BIGINT AS max_gap_min
FROM (
  SELECT location_name, m - lag(m) OVER (PARTITION BY location_name ORDER BY s) AS gap
  FROM (SELECT DISTINCT location_name, snapshot_ts_utc AS s,
               CAST(epoch(date_trunc('minute', snapshot_ts_utc)) // 60 AS BIGINT) AS m
        FROM forecast_hourly)
) GROUP BY location_name
