-- Card features at twelve past dates, each computed anew from the earlier purchases.
SELECT
    cutoff::DATE AS as_of, card_id,
    count(*) AS transactions_count,
    count(DISTINCT merchant_id) AS merchant_id_nunique,
    avg(authorized_flag) AS authorized_flag_mean,
    coalesce(sum(purchase_amount), 0) AS purchase_amount_sum,
    avg(purchase_amount) AS purchase_amount_mean,
    stddev_samp(purchase_amount) AS purchase_amount_std,
    floor((epoch_us(max(purchase_date)) - epoch_us(min(purchase_date))) / 86400e6)::BIGINT
        AS purchase_date_diff,
    floor((epoch_us(cutoff) - epoch_us(max(purchase_date))) / 86400e6)::BIGINT
        AS purchase_date_uptonow
FROM (${binarize})
JOIN generate_series(TIMESTAMP '2017-03-01', TIMESTAMP '2018-02-01', INTERVAL 1 MONTH)
    AS cutoffs (cutoff) ON purchase_date < cutoff
WHERE log_name = 'history' AND card_id IS NOT NULL
GROUP BY cutoff, card_id
