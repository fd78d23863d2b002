-- When and where each card buys, in each log.
WITH purchases AS (
    SELECT * REPLACE (if(log_name = 'history', authorized_flag, NULL) AS authorized_flag),
        coalesce(isodow(purchase_date) >= 6, false)::BIGINT AS weekend,
        avg(purchase_amount) OVER (PARTITION BY log_name, category_2) AS category_2_mean,
        avg(purchase_amount) OVER (PARTITION BY log_name, category_3) AS category_3_mean
    FROM (${imputed_purchases})
    WHERE log_name <> 'late'
)
SELECT
    log_name, card_id,
    count(DISTINCT month(purchase_date)) AS month_nunique,
    count(DISTINCT hour(purchase_date)) AS hour_nunique,
    count(DISTINCT weekofyear(purchase_date)) AS weekofyear_nunique,
    count(DISTINCT isodow(purchase_date)) AS dayofweek_nunique,
    count(DISTINCT year(purchase_date)) AS year_nunique,
    count(DISTINCT subsector_id) AS subsector_id_nunique,
    count(DISTINCT merchant_id) AS merchant_id_nunique,
    count(DISTINCT merchant_category_id) AS merchant_category_id_nunique,
    coalesce(sum(purchase_amount), 0) AS purchase_amount_sum,
    max(purchase_amount) AS purchase_amount_max,
    min(purchase_amount) AS purchase_amount_min,
    avg(purchase_amount) AS purchase_amount_mean,
    var_samp(purchase_amount) AS purchase_amount_var,
    coalesce(sum(installments), 0)::BIGINT AS installments_sum,
    max(installments) AS installments_max,
    min(installments) AS installments_min,
    avg(installments) AS installments_mean,
    var_samp(installments) AS installments_var,
    max(purchase_date) AS purchase_date_max,
    min(purchase_date) AS purchase_date_min,
    max(month_lag) AS month_lag_max,
    min(month_lag) AS month_lag_min,
    avg(month_lag) AS month_lag_mean,
    var_samp(month_lag) AS month_lag_var,
    avg(month_diff) AS month_diff_mean,
    if(log_name = 'history', coalesce(sum(authorized_flag), 0), NULL)::BIGINT
        AS authorized_flag_sum,
    avg(authorized_flag) AS authorized_flag_mean,
    coalesce(sum(weekend), 0)::BIGINT AS weekend_sum,
    avg(weekend) AS weekend_mean,
    coalesce(sum(category_1), 0)::BIGINT AS category_1_sum,
    avg(category_1) AS category_1_mean,
    count(*) AS card_id_size,
    avg(category_2_mean) AS category_2_mean_mean,
    avg(category_3_mean) AS category_3_mean_mean
FROM purchases
WHERE card_id IS NOT NULL
GROUP BY log_name, card_id
