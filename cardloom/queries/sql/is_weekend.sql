-- Whether each purchase was made on a weekend.
SELECT log_name, card_id, purchase_date, weekend
FROM (${calendar_transactions})
