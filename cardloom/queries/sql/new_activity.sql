-- Each card's activity in the new log, under prefixed names.
SELECT card_id, purchase_amount_sum AS new_purchase_amount_sum,
       purchase_date_max AS new_purchase_date_max, purchase_date_min AS new_purchase_date_min,
       card_id_size AS new_card_id_size
FROM (${card_activity})
WHERE log_name = 'new'
