-- The filled values in each column of history.
SELECT column_name, row_count, non_null_count
FROM (${log_column_profile})
WHERE log_name = 'history'
