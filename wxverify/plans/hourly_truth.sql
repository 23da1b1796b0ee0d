-- with: truth
SELECT timezone('UTC', valid_ts) AS valid_ts_utc, zone, c_region, icao, tmpf_observed,
       obs_minute_offset::BIGINT AS obs_minute_offset, n_obs_in_window, 'iowa_mesonet_asos' AS source
FROM truth
