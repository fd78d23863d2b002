-- The distinct values of the identifier columns, and the logs that each occurs in.
SELECT column_name, value_text,
       bool_or(log_name = 'history') AS in_history, bool_or(log_name = 'new') AS in_new
FROM (SELECT COLUMNS(*)::VARCHAR FROM (${logs}))
UNPIVOT INCLUDE NULLS (
    value_text FOR column_name IN (card_id, merchant_id, merchant_category_id, city_id)
)
GROUP BY column_name, value_text
