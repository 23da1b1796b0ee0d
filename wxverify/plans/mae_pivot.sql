SELECT zone, bucket, avg(mae) FILTER (WHERE source = 'noaa') AS noaa_mae, avg(mae) FILTER (WHERE source = 'vendor') AS vendor_mae
FROM score_history GROUP BY zone, bucket
