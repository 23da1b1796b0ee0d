SELECT * FROM score_history WHERE asos_date = (SELECT max(asos_date) FROM score_history)
