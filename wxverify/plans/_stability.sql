-- with: history
SELECT location_name, valid_ts, max(hour_offset) AS max_leadtime, max(temp_f) - min(temp_f) AS temp_spread,
       max(precip_prob_pct) - min(precip_prob_pct) AS precip_spread,
       max(wind_speed_mph) - min(wind_speed_mph) AS wind_spread, stddev_samp(temp_f) AS temp_std,
       count(DISTINCT snapshot_ts)::BIGINT AS n_snaps
FROM history GROUP BY location_name, valid_ts HAVING count(DISTINCT snapshot_ts) >= 2
