WITH s AS (
  SELECT path, modification_time, content, CAST(timezone('America/New_York', modification_time) AS DATE) AS capture_date,
         lower(sha256(content)) AS sha256
  FROM landed_files
), d AS (
  SELECT path, modification_time, sha256,
         CASE WHEN lag(sha256) OVER (PARTITION BY capture_date ORDER BY modification_time, path, content) = sha256
              THEN 'skip' ELSE 'copy' END AS action
  FROM (SELECT DISTINCT * FROM s)
)
SELECT s.path, s.modification_time, s.capture_date, s.sha256, d.action
FROM s JOIN d ON d.path = s.path AND d.modification_time = s.modification_time AND d.sha256 = s.sha256
