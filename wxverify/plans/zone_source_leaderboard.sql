-- with: pooled
SELECT zone, bucket,
       arg_min(source, (weighted_mae, source)) FILTER (WHERE total_obs >= 200) AS best_source,
       min(weighted_mae) FILTER (WHERE total_obs >= 200) AS best_mae,
       count(*) FILTER (WHERE total_obs >= 200)::BIGINT AS sources_compared
FROM pooled GROUP BY zone, bucket
