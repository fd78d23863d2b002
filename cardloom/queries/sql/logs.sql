-- Both logs, with NaN as null.
SELECT * EXCLUDE (received_at) FROM (${purchases}) WHERE log_name <> 'late'
