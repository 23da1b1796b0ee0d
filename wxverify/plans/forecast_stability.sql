-- with: stability
SELECT location_name, timezone('UTC', valid_ts) AS valid_ts_utc, max_leadtime, temp_spread, precip_spread,
       wind_spread, temp_std, n_snaps
FROM stability
