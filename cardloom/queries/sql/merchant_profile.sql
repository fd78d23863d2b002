-- One feature row per merchant, over both logs.
SELECT
    merchant_id,
    count(*) AS transactions_count,
    count(DISTINCT card_id) AS card_id_nunique,
    count(DISTINCT city_id) AS city_id_nunique,
    count(DISTINCT merchant_category_id) AS merchant_category_id_nunique,
    avg(authorized_flag) AS authorized_flag_mean,
    avg(category_1) AS category_1_mean,
    coalesce(sum(purchase_amount), 0) AS purchase_amount_sum,
    avg(purchase_amount) AS purchase_amount_mean,
    max(purchase_amount) AS purchase_amount_max,
    min(purchase_amount) AS purchase_amount_min,
    stddev_samp(purchase_amount) AS purchase_amount_std,
    avg(installments) AS installments_mean,
    max(installments) AS installments_max,
    min(purchase_date) AS purchase_date_min,
    max(purchase_date) AS purchase_date_max
FROM (${binarize})
WHERE merchant_id IS NOT NULL
GROUP BY merchant_id
