-- Per card, the four features whose percentiles are estimated.
SELECT
    count(*) AS transactions_count,
    count(DISTINCT merchant_id) AS merchant_id_nunique,
    max(purchase_amount) AS purchase_amount_max,
    max(installments) AS installments_max
FROM (${history})
WHERE card_id IS NOT NULL
GROUP BY card_id
