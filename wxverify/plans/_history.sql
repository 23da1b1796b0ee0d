-- Forecast history with naive UTC times, NaN measures as NULL, repeated appends once.
SELECT DISTINCT ON (location_name, snapshot_ts, valid_ts) * FROM (
  SELECT timezone('UTC', snapshot_ts_utc) AS snapshot_ts, location_name, lat, lon, valid_ts_local, utc_offset_min,
         timezone('UTC', valid_ts_utc) AS valid_ts, hour_offset,
         CASE WHEN isnan(temp_f) THEN NULL ELSE temp_f END AS temp_f,
         CASE WHEN isnan(precip_prob_pct) THEN NULL ELSE precip_prob_pct END AS precip_prob_pct,
         CASE WHEN isnan(cloud_cover_pct) THEN NULL ELSE cloud_cover_pct END AS cloud_cover_pct,
         CASE WHEN isnan(wind_speed_mph) THEN NULL ELSE wind_speed_mph END AS wind_speed_mph,
         CASE WHEN isnan(wind_dir_deg) THEN NULL ELSE wind_dir_deg END AS wind_dir_deg
  FROM forecast_hourly
)
