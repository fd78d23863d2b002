-- The moments of amounts and installments of each card in each log.
SELECT
    log_name, card_id,
    count(purchase_amount) AS purchase_amount_count,
    coalesce(sum(purchase_amount), 0) AS purchase_amount_sum,
    avg(purchase_amount) AS purchase_amount_mean,
    min(purchase_amount) AS purchase_amount_min,
    max(purchase_amount) AS purchase_amount_max,
    stddev_samp(purchase_amount) AS purchase_amount_std,
    var_samp(purchase_amount) AS purchase_amount_var,
    count(installments) AS installments_count,
    coalesce(sum(installments), 0)::BIGINT AS installments_sum,
    avg(installments) AS installments_mean,
    min(installments) AS installments_min,
    max(installments) AS installments_max,
    stddev_samp(installments) AS installments_std,
    var_samp(installments) AS installments_var
FROM (${logs})
WHERE card_id IS NOT NULL
GROUP BY log_name, card_id
