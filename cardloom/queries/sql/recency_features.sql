-- Each card's span, rhythm and recency in history.
SELECT * EXCLUDE (log_name) FROM (${card_activity}) WHERE log_name = 'history'
