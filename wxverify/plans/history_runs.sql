-- with: history
WITH snapshots AS (
  SELECT location_name, snapshot_ts, row_number() OVER (PARTITION BY location_name ORDER BY snapshot_ts) AS number
  FROM (SELECT DISTINCT location_name, snapshot_ts FROM history)
), told AS (
  SELECT h.*, number, row(lat, lon, valid_ts_local, utc_offset_min, temp_f, precip_prob_pct, cloud_cover_pct, wind_speed_mph, wind_dir_deg)::VARCHAR AS said
  FROM history h JOIN snapshots s ON s.location_name = h.location_name AND s.snapshot_ts = h.snapshot_ts
), stretches AS (
  SELECT *, number - row_number() OVER (PARTITION BY location_name, valid_ts, said ORDER BY number) AS stretch FROM told
)
SELECT location_name, timezone('UTC', valid_ts) AS valid_ts_utc, timezone('UTC', min(snapshot_ts)) AS first_snapshot_ts_utc,
       timezone('UTC', max(snapshot_ts)) AS last_snapshot_ts_utc, count(*) AS n_issues, any_value(lat) AS lat, any_value(lon) AS lon,
       any_value(valid_ts_local) AS valid_ts_local, any_value(utc_offset_min) AS utc_offset_min, any_value(temp_f) AS temp_f,
       any_value(precip_prob_pct) AS precip_prob_pct, any_value(cloud_cover_pct) AS cloud_cover_pct,
       any_value(wind_speed_mph) AS wind_speed_mph, any_value(wind_dir_deg) AS wind_dir_deg
FROM stretches GROUP BY location_name, valid_ts, said, stretch
