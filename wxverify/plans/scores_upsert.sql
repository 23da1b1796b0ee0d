-- with: backfill
SELECT * FROM backfill
UNION ALL
SELECT h.* FROM score_history h
WHERE NOT EXISTS (SELECT 1 FROM backfill b WHERE b.asos_date = h.asos_date AND b.zone = h.zone
                  AND b.source = h.source AND b.bucket = h.bucket)
