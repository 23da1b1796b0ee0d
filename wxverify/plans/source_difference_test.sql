-- with: detail
SELECT zone, bucket, count(*)::BIGINT AS n_hours, avg(d) AS mean_d, stddev_samp(d) AS sd_d,
       CASE WHEN stddev_samp(d) IS NOT NULL AND stddev_samp(d) <> 0 THEN avg(d) / (stddev_samp(d) / sqrt(count(*))) END AS t_stat
FROM (
  SELECT zone, bucket, valid_ts,
         avg(abs_error) FILTER (WHERE source = 'noaa') - avg(abs_error) FILTER (WHERE source = 'vendor') AS d
  FROM detail WHERE bucket IS NOT NULL GROUP BY zone, bucket, valid_ts
) WHERE d IS NOT NULL GROUP BY zone, bucket
