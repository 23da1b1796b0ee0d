WITH p AS (
  SELECT trim(station) AS station, valid, tmpf, trim(tmpf) AS t,
         CASE WHEN regexp_full_match(valid, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}')
              THEN try_strptime(valid, '%Y-%m-%d %H:%M') END AS ts,
         CASE WHEN isfinite(TRY_CAST(trim(tmpf) AS DOUBLE)) THEN TRY_CAST(trim(tmpf) AS DOUBLE) END AS num
  FROM station_obs
)
SELECT g.*, coalesce(b.c, 0)::BIGINT AS bad_time_rows FROM (
  SELECT station, strftime(ts, '%Y-%m-%d') AS asos_date, count(*)::BIGINT AS rows,
         count(DISTINCT (valid, tmpf))::BIGINT AS distinct_rows,
         count(*) FILTER (WHERE t = 'M' OR t = '')::BIGINT AS missing, count(*) FILTER (WHERE t = 'T')::BIGINT AS trace,
         count(num)::BIGINT AS numeric, count(DISTINCT hour(ts)) FILTER (WHERE num IS NOT NULL)::BIGINT AS hours_with_reading
  FROM p WHERE ts IS NOT NULL GROUP BY ALL
) g LEFT JOIN (SELECT station, count(*) AS c FROM p WHERE ts IS NULL GROUP BY station) b ON b.station = g.station
