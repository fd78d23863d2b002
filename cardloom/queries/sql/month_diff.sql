-- The age of every purchase in 30-day blocks, plus its month lag.
SELECT log_name, card_id, purchase_date, month_lag, month_diff
FROM (${calendar_transactions})
