-- with: parsed_obs
SELECT station, timezone('UTC', ts) AS ts, tmpf FROM parsed_obs WHERE ts IS NOT NULL
