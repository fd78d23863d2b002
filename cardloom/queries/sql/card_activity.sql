-- Each card's amount, first and last purchase, rows and recency, in each log.
SELECT
    log_name, card_id,
    coalesce(sum(purchase_amount), 0) AS purchase_amount_sum,
    max(purchase_date) AS purchase_date_max,
    min(purchase_date) AS purchase_date_min,
    count(*) AS card_id_size,
    floor((epoch_us(purchase_date_max) - epoch_us(purchase_date_min)) / 86400e6)::BIGINT
        AS purchase_date_diff,
    purchase_date_diff / card_id_size AS purchase_date_average,
    floor((epoch_us(TIMESTAMP '2018-02-01') - epoch_us(purchase_date_max)) / 86400e6)::BIGINT
        AS purchase_date_uptonow
FROM (${logs})
WHERE card_id IS NOT NULL
GROUP BY log_name, card_id
