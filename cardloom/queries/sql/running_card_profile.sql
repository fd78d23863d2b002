-- The profile of every card over all of history.
SELECT
    card_id,
    count(*) AS transactions_count,
    avg(authorized_flag) AS authorized_flag_mean,
    count(DISTINCT merchant_id) AS merchant_id_nunique,
    count(DISTINCT city_id) AS city_id_nunique,
    coalesce(sum(purchase_amount), 0) AS purchase_amount_sum,
    avg(purchase_amount) AS purchase_amount_mean,
    max(purchase_amount) AS purchase_amount_max,
    min(purchase_amount) AS purchase_amount_min,
    stddev_samp(purchase_amount) AS purchase_amount_std,
    min(purchase_date) AS purchase_date_min,
    max(purchase_date) AS purchase_date_max
FROM (${imputed_purchases})
WHERE log_name = 'history' AND card_id IS NOT NULL
GROUP BY card_id
