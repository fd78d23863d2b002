-- The late purchases, cleaned and with their segment.
SELECT
    CASE authorized_flag WHEN 1 THEN 'authorized' WHEN 0 THEN 'declined' ELSE 'unknown' END
        AS segment,
    * EXCLUDE (log_name)
FROM (${imputed_purchases})
WHERE log_name = 'late'
