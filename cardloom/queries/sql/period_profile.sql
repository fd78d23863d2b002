-- Mean and deviation of each card's monthly statistics, over history.
SELECT
    card_id,
    avg(month_lag) AS month_lag_mean,
    stddev_samp(month_lag) AS month_lag_std,
    avg(purchase_amount_count) AS purchase_amount_count_mean,
    stddev_samp(purchase_amount_count) AS purchase_amount_count_std,
    avg(purchase_amount_sum) AS purchase_amount_sum_mean,
    stddev_samp(purchase_amount_sum) AS purchase_amount_sum_std,
    avg(purchase_amount_mean) AS purchase_amount_mean_mean,
    stddev_samp(purchase_amount_mean) AS purchase_amount_mean_std,
    avg(purchase_amount_min) AS purchase_amount_min_mean,
    stddev_samp(purchase_amount_min) AS purchase_amount_min_std,
    avg(purchase_amount_max) AS purchase_amount_max_mean,
    stddev_samp(purchase_amount_max) AS purchase_amount_max_std,
    avg(purchase_amount_std) AS purchase_amount_std_mean,
    stddev_samp(purchase_amount_std) AS purchase_amount_std_std,
    avg(installments_count) AS installments_count_mean,
    stddev_samp(installments_count) AS installments_count_std,
    avg(installments_sum) AS installments_sum_mean,
    stddev_samp(installments_sum) AS installments_sum_std,
    avg(installments_mean) AS installments_mean_mean,
    stddev_samp(installments_mean) AS installments_mean_std,
    avg(installments_min) AS installments_min_mean,
    stddev_samp(installments_min) AS installments_min_std,
    avg(installments_max) AS installments_max_mean,
    stddev_samp(installments_max) AS installments_max_std,
    avg(installments_std) AS installments_std_mean,
    stddev_samp(installments_std) AS installments_std_std
FROM (${period_stats})
GROUP BY card_id
