SELECT asos_date, zone, source, bucket, count(*)::BIGINT AS copies,
       count(*) FILTER (WHERE NOT coalesce(n >= 1 AND abs(bias) <= mae + 1e-6 AND mae <= rmse + 1e-6
                                           AND rmse <= max_abs_error + 1e-6, false))::BIGINT AS breaking
FROM score_history GROUP BY asos_date, zone, source, bucket
HAVING count(*) > 1 OR breaking > 0
