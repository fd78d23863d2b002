-- Every purchase with the mean amount of its category levels in its own log.
SELECT
    log_name, card_id, purchase_date, category_2, category_3, purchase_amount,
    if(category_2 IS NULL, NULL, avg(purchase_amount) OVER (PARTITION BY log_name, category_2))
        AS category_2_mean,
    if(category_3 IS NULL, NULL, avg(purchase_amount) OVER (PARTITION BY log_name, category_3))
        AS category_3_mean
FROM (${logs})
