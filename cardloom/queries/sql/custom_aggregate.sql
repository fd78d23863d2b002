-- Per card: time span, mean, range and median amount, and most frequent merchant.
WITH purchases AS (SELECT *, epoch_us(purchase_date) / 1e6 AS seconds FROM (${history})),
favourites AS (
    SELECT card_id, merchant_id AS merchant_id_mode
    FROM purchases
    WHERE merchant_id IS NOT NULL
    GROUP BY card_id, merchant_id
    QUALIFY row_number() OVER (PARTITION BY card_id ORDER BY count(*) DESC, merchant_id) = 1
)
SELECT
    card_id,
    max(seconds) - min(seconds) AS purchase_date_ptp,
    min(seconds) AS purchase_date_min,
    max(seconds) AS purchase_date_max,
    avg(purchase_amount) AS purchase_amount_mean,
    max(purchase_amount) - min(purchase_amount) AS purchase_amount_ptp,
    median(purchase_amount) AS purchase_amount_median,
    merchant_id_mode
FROM purchases LEFT JOIN favourites USING (card_id)
WHERE card_id IS NOT NULL
GROUP BY card_id, merchant_id_mode
