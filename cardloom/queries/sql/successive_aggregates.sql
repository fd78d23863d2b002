-- How each card's mean amount varies from merchant to merchant.
SELECT
    card_id,
    count(*) AS merchant_count,
    avg(typical) AS merchant_id_purchase_amount_mean,
    min(typical) AS merchant_id_purchase_amount_min,
    max(typical) AS merchant_id_purchase_amount_max,
    stddev_samp(typical) AS merchant_id_purchase_amount_std
FROM (
    SELECT card_id, avg(purchase_amount) AS typical
    FROM (${history})
    WHERE card_id IS NOT NULL AND merchant_id IS NOT NULL
    GROUP BY card_id, merchant_id
)
GROUP BY card_id
