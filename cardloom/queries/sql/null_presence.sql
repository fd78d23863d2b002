-- Which columns of history have a missing value.
SELECT column_name, has_null
FROM (${log_column_profile})
WHERE log_name = 'history'
