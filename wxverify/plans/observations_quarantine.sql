-- with: parsed_obs
SELECT station, valid, tmpf_text AS tmpf, 'unreadable time' AS reason FROM parsed_obs WHERE ts IS NULL
