-- Statistics of approved purchases per card and month, over history.
SELECT
    card_id, month_lag,
    count(purchase_amount) AS purchase_amount_count,
    coalesce(sum(purchase_amount), 0) AS purchase_amount_sum,
    avg(purchase_amount) AS purchase_amount_mean,
    min(purchase_amount) AS purchase_amount_min,
    max(purchase_amount) AS purchase_amount_max,
    stddev_samp(purchase_amount) AS purchase_amount_std,
    count(installments) AS installments_count,
    coalesce(sum(installments), 0)::BIGINT AS installments_sum,
    avg(installments) AS installments_mean,
    min(installments) AS installments_min,
    max(installments) AS installments_max,
    stddev_samp(installments) AS installments_std
FROM (${purchases})
WHERE log_name = 'history' AND authorized_flag = 'Y'
  AND card_id IS NOT NULL AND month_lag IS NOT NULL
GROUP BY card_id, month_lag
