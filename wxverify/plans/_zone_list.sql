-- The cleaned zone list; ord and last_ord are the table positions of the zone's first and last rows.
SELECT zone, c_region, icao, wban, lat, lon, ord, last_ord FROM (
  SELECT zone, c_region, icao, wban, lat, lon, min(ord) AS ord, max(ord) AS last_ord, count(*) OVER (PARTITION BY zone) AS versions
  FROM (
    SELECT trim(regexp_replace(trim(zone), '^' || chr(65279), '')) AS zone,
           CASE WHEN regexp_full_match(trim(regexp_replace(trim(c_region), '^' || chr(65279), '')), '[+-]?[0-9]+')
                THEN TRY_CAST(trim(c_region) AS INTEGER) END AS c_region,
           trim(regexp_replace(trim(icao), '^' || chr(65279), '')) AS icao,
           nullif(trim(regexp_replace(trim(wban), '^' || chr(65279), '')), '') AS wban,
           lat, lon, ord
    FROM (SELECT *, row_number() OVER () AS ord FROM zones)
  )
  WHERE coalesce(zone, '') <> '' AND c_region IS NOT NULL
    AND lat IS NOT NULL AND lon IS NOT NULL AND isfinite(lat) AND isfinite(lon)
  GROUP BY zone, c_region, icao, wban, lat, lon
)
WHERE versions = 1
