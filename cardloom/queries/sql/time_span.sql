-- The first and last purchase of each card in each log, and their gap.
SELECT
    log_name, card_id,
    max(purchase_epoch) - min(purchase_epoch) AS purchase_date_ptp,
    min(purchase_epoch) AS purchase_date_min,
    max(purchase_epoch) AS purchase_date_max
FROM (${epoch_seconds})
WHERE card_id IS NOT NULL
GROUP BY log_name, card_id
