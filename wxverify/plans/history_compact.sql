-- with: history
SELECT timezone('UTC', snapshot_ts) AS snapshot_ts_utc, location_name, lat, lon, valid_ts_local, utc_offset_min,
       timezone('UTC', valid_ts) AS valid_ts_utc, hour_offset, temp_f, precip_prob_pct, cloud_cover_pct,
       wind_speed_mph, wind_dir_deg
FROM history
