-- The calendar fields of every purchase.
SELECT log_name, card_id, purchase_date, year, month, weekofyear, dayofweek, hour
FROM (${calendar_transactions})
