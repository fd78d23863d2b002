-- 48 features per segment and card, after imputation.
SELECT
    segment, card_id,
    count(*) AS transactions_count,
    coalesce(sum(category_1), 0)::BIGINT AS category_1_sum,
    avg(category_1) AS category_1_mean,
    stddev_samp(category_1) AS category_1_std,
    avg(category_2_1) AS category_2_1_mean,
    stddev_samp(category_2_1) AS category_2_1_std,
    avg(category_2_2) AS category_2_2_mean,
    stddev_samp(category_2_2) AS category_2_2_std,
    avg(category_2_3) AS category_2_3_mean,
    stddev_samp(category_2_3) AS category_2_3_std,
    avg(category_2_4) AS category_2_4_mean,
    stddev_samp(category_2_4) AS category_2_4_std,
    avg(category_2_5) AS category_2_5_mean,
    stddev_samp(category_2_5) AS category_2_5_std,
    avg(category_3_A) AS category_3_A_mean,
    stddev_samp(category_3_A) AS category_3_A_std,
    avg(category_3_B) AS category_3_B_mean,
    stddev_samp(category_3_B) AS category_3_B_std,
    avg(category_3_C) AS category_3_C_mean,
    stddev_samp(category_3_C) AS category_3_C_std,
    count(DISTINCT merchant_id) AS merchant_id_nunique,
    count(DISTINCT merchant_category_id) AS merchant_category_id_nunique,
    count(DISTINCT state_id) AS state_id_nunique,
    count(DISTINCT city_id) AS city_id_nunique,
    count(DISTINCT subsector_id) AS subsector_id_nunique,
    coalesce(sum(purchase_amount), 0) AS purchase_amount_sum,
    avg(purchase_amount) AS purchase_amount_mean,
    max(purchase_amount) AS purchase_amount_max,
    min(purchase_amount) AS purchase_amount_min,
    stddev_samp(purchase_amount) AS purchase_amount_std,
    coalesce(sum(installments), 0)::BIGINT AS installments_sum,
    avg(installments) AS installments_mean,
    max(installments) AS installments_max,
    min(installments) AS installments_min,
    stddev_samp(installments) AS installments_std,
    avg(purchase_month) AS purchase_month_mean,
    max(purchase_month) AS purchase_month_max,
    min(purchase_month) AS purchase_month_min,
    stddev_samp(purchase_month) AS purchase_month_std,
    max(purchase_epoch) - min(purchase_epoch) AS purchase_date_ptp,
    min(purchase_epoch) AS purchase_date_min,
    max(purchase_epoch) AS purchase_date_max,
    avg(month_lag) AS month_lag_mean,
    max(month_lag) AS month_lag_max,
    min(month_lag) AS month_lag_min,
    stddev_samp(month_lag) AS month_lag_std,
    avg(month_diff) AS month_diff_mean,
    stddev_samp(month_diff) AS month_diff_std
FROM (${clean_transactions})
WHERE card_id IS NOT NULL
GROUP BY segment, card_id
