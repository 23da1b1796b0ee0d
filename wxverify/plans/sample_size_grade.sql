-- with: pooled
SELECT zone, source, bucket, total_obs, weighted_mae,
       CASE WHEN total_obs < 30 THEN 'insufficient' WHEN total_obs < 100 THEN 'usable'
            WHEN total_obs < 200 THEN 'serious' ELSE 'decisive' END AS grade,
       total_obs >= 200 AS can_name_winner
FROM pooled
