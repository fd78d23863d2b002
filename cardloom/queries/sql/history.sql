-- History, with NaN as null.
SELECT * EXCLUDE (log_name) FROM (${logs}) WHERE log_name = 'history'
