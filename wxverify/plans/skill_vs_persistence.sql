-- with: detail, readings, stations
WITH last AS (
  SELECT i.zone, i.snapshot_ts, max(struct_pack(ts := r.ts, tmpf := r.tmpf)) AS r
  FROM (SELECT DISTINCT d.zone, d.snapshot_ts, s.station FROM detail d JOIN stations s ON s.zone = d.zone
        WHERE d.bucket IS NOT NULL) i
  ASOF JOIN (SELECT station, ts, max(tmpf) AS tmpf FROM readings WHERE tmpf IS NOT NULL GROUP BY station, ts) r
       ON r.station = i.station AND i.snapshot_ts >= r.ts
  GROUP BY i.zone, i.snapshot_ts
)
SELECT d.zone, d.source, d.bucket, count(*)::BIGINT AS n, avg(d.abs_error) AS mae,
       avg(abs(l.r.tmpf - d.tmpf_observed)) AS mae_persistence,
       CASE WHEN avg(abs(l.r.tmpf - d.tmpf_observed)) <> 0
            THEN 1 - avg(d.abs_error) / avg(abs(l.r.tmpf - d.tmpf_observed)) END AS skill
FROM detail d JOIN last l ON l.zone = d.zone AND l.snapshot_ts = d.snapshot_ts
WHERE d.bucket IS NOT NULL AND abs(epoch(d.valid_ts) - epoch(l.r.ts)) > 1800
GROUP BY d.zone, d.source, d.bucket
