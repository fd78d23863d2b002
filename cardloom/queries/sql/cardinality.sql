-- The number of distinct values in each column of history.
SELECT column_name, cardinality
FROM (${log_column_profile})
WHERE log_name = 'history'
