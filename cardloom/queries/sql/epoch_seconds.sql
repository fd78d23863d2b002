-- The time of every purchase in seconds since 1970.
SELECT log_name, card_id, purchase_date, epoch_us(purchase_date) / 1e6 AS purchase_epoch
FROM (${logs})
