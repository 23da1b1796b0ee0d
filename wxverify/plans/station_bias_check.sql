-- with: detail
WITH actuals AS (
  SELECT v.zone, count(*) AS n, avg(v.value - t.tmpf_observed) AS m
  FROM vendor_rows v JOIN truth t ON t.zone = v.zone AND t.valid_ts = v.valid_ts
  WHERE c_weather_source = 1 AND tmpf_observed IS NOT NULL GROUP BY v.zone
), errors AS (
  SELECT zone, count(*) FILTER (source = 'noaa') AS n_noaa, avg(error) FILTER (source = 'noaa') AS noaa,
         count(*) FILTER (source = 'vendor') AS n_vendor, avg(error) FILTER (source = 'vendor') AS vendor
  FROM detail WHERE bucket IS NOT NULL GROUP BY zone
)
SELECT z.zone, coalesce(a.n, 0) AS n_actuals, a.m AS actuals_diff, coalesce(n_noaa, 0) AS n_noaa, noaa AS noaa_bias,
       coalesce(n_vendor, 0) AS n_vendor, vendor AS vendor_bias,
       CASE WHEN a.m IS NULL OR noaa IS NULL OR vendor IS NULL THEN NULL WHEN a.m > 0 AND noaa > 0 AND vendor > 0 THEN least(a.m, noaa, vendor)
            WHEN a.m < 0 AND noaa < 0 AND vendor < 0 THEN greatest(a.m, noaa, vendor) ELSE 0 END AS shared_bias
FROM zone_list z LEFT JOIN actuals a ON a.zone = z.zone LEFT JOIN errors e ON e.zone = z.zone
