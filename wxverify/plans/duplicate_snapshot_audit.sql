SELECT location_name, snapshot_ts_utc, count(*)::BIGINT AS stored_rows, count(DISTINCT valid_ts_utc)::BIGINT AS distinct_hours
FROM forecast_hourly GROUP BY location_name, snapshot_ts_utc
HAVING count(*) > count(DISTINCT valid_ts_utc)
