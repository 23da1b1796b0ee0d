-- with: detail
SELECT zone, source, bucket, n,
       CASE WHEN vf = 0 THEN 1.0 ELSE cv / vf END AS slope,
       CASE WHEN vf = 0 THEN md ELSE mo - (cv / vf) * mf END AS intercept
FROM (
  SELECT zone, source, bucket, count(*)::BIGINT AS n, covar_pop(forecast_tmpf, tmpf_observed) AS cv,
         var_pop(forecast_tmpf) AS vf, avg(forecast_tmpf) AS mf, avg(tmpf_observed) AS mo,
         avg(tmpf_observed - forecast_tmpf) AS md
  FROM detail WHERE bucket IS NOT NULL AND asos_date < '2026-03-08' GROUP BY zone, source, bucket
) WHERE n >= 2
