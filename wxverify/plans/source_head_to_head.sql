WITH p AS (
  SELECT zone,
         sum(mae * n) FILTER (WHERE source = 'vendor') / sum(n) FILTER (WHERE source = 'vendor') AS vendor_mae,
         sum(mae * n) FILTER (WHERE source = 'noaa') / sum(n) FILTER (WHERE source = 'noaa') AS noaa_mae
  FROM score_history WHERE bucket = '24-48h' GROUP BY zone
  HAVING count(*) FILTER (WHERE source = 'vendor') > 0 AND count(*) FILTER (WHERE source = 'noaa') > 0
), w AS (
  SELECT *, noaa_mae - vendor_mae AS delta,
         CASE WHEN noaa_mae - vendor_mae > 0 THEN 'vendor' WHEN noaa_mae - vendor_mae < 0 THEN 'noaa'
              WHEN noaa_mae - vendor_mae = 0 THEN 'tie' END AS winner
  FROM p
)
SELECT zone, vendor_mae, noaa_mae, delta, winner,
       count(*) OVER (PARTITION BY winner)::BIGINT AS zones_won_by_winner,
       CASE WHEN winner <> 'tie' THEN avg(abs(delta)) OVER (PARTITION BY winner) END AS mean_margin_of_winner
FROM w
