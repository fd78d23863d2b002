-- The age of every purchase in whole days.
SELECT log_name, card_id, purchase_date, elapsed_days
FROM (${calendar_transactions})
