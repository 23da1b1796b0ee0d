WITH c AS (
  SELECT trim(regexp_replace(trim(zone), '^' || chr(65279), '')) AS zone,
         CASE WHEN regexp_full_match(trim(regexp_replace(trim(c_region), '^' || chr(65279), '')), '[+-]?[0-9]+')
              THEN TRY_CAST(trim(c_region) AS INTEGER) END AS c_region,
         trim(regexp_replace(trim(icao), '^' || chr(65279), '')) AS icao,
         nullif(trim(regexp_replace(trim(wban), '^' || chr(65279), '')), '') AS wban,
         lat, lon, trim(regexp_replace(trim(c_region), '^' || chr(65279), '')) AS c_region_text
  FROM zones
), r AS (
  SELECT *, CASE WHEN coalesce(zone, '') = '' THEN 'blank zone'
                 WHEN c_region IS NULL THEN 'c_region is not a whole number'
                 WHEN lat IS NULL OR lon IS NULL OR NOT isfinite(lat) OR NOT isfinite(lon) THEN 'missing or non-finite coordinates'
            END AS reason
  FROM c
), d AS (
  SELECT zone, c_region, icao, wban, lat, lon, min(c_region_text) AS c_region_text,
         count(*) OVER (PARTITION BY zone) AS versions
  FROM r WHERE reason IS NULL GROUP BY zone, c_region, icao, wban, lat, lon
)
SELECT zone, c_region, icao, wban, lat, lon, c_region_text, reason FROM r WHERE reason IS NOT NULL
UNION ALL
SELECT zone, c_region, icao, wban, lat, lon, c_region_text, 'zone has conflicting rows' FROM d WHERE versions > 1
