-- Both logs cleaned, imputed, encoded and split into segments.
SELECT
    CASE WHEN log_name = 'new' THEN 'new' WHEN authorized_flag = 1 THEN 'authorized'
         ELSE 'declined' END AS segment,
    card_id, authorized_flag, category_1,
    (category_2 IS NOT DISTINCT FROM 1)::BIGINT AS category_2_1,
    (category_2 IS NOT DISTINCT FROM 2)::BIGINT AS category_2_2,
    (category_2 IS NOT DISTINCT FROM 3)::BIGINT AS category_2_3,
    (category_2 IS NOT DISTINCT FROM 4)::BIGINT AS category_2_4,
    (category_2 IS NOT DISTINCT FROM 5)::BIGINT AS category_2_5,
    (category_3 IS NOT DISTINCT FROM 'A')::BIGINT AS category_3_A,
    (category_3 IS NOT DISTINCT FROM 'B')::BIGINT AS category_3_B,
    (category_3 IS NOT DISTINCT FROM 'C')::BIGINT AS category_3_C,
    merchant_id, merchant_category_id, subsector_id, city_id, state_id, installments,
    purchase_amount, purchase_date, month_lag, month_diff,
    month(purchase_date) AS purchase_month,
    epoch_us(purchase_date) / 1e6 AS purchase_epoch
FROM (${imputed_purchases})
WHERE log_name = 'new' OR (log_name = 'history' AND authorized_flag IS NOT NULL)
