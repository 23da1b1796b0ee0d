-- Station rows with the strict time and the number parsed (repeats kept).
SELECT trim(station) AS station, valid, tmpf AS tmpf_text,
       CASE WHEN regexp_full_match(valid, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}')
            THEN try_strptime(valid, '%Y-%m-%d %H:%M') END AS ts,
       CASE WHEN isfinite(TRY_CAST(trim(tmpf) AS DOUBLE)) THEN TRY_CAST(trim(tmpf) AS DOUBLE) END AS tmpf
FROM station_obs
