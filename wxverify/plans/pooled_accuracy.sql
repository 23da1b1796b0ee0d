-- with: pooled
SELECT * FROM pooled
