-- Features of approved purchases per card, over history and all late deliveries.
SELECT
    card_id,
    count(*) AS transactions_count,
    count(DISTINCT merchant_id) AS merchant_id_nunique,
    coalesce(sum(purchase_amount), 0) AS purchase_amount_sum,
    avg(purchase_amount) AS purchase_amount_mean,
    stddev_samp(purchase_amount) AS purchase_amount_std,
    min(purchase_date) AS purchase_date_min,
    max(purchase_date) AS purchase_date_max,
    max(received_at) AS last_received_at
FROM (${imputed_purchases})
WHERE log_name IN ('history', 'late') AND authorized_flag = 1 AND card_id IS NOT NULL
GROUP BY card_id
