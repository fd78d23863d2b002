-- Statistics of each card's group means, for four pairs of group and measure.
WITH purchases AS (SELECT * FROM (${binarize}) WHERE log_name = 'new' AND card_id IS NOT NULL),
category_1_purchase_amount AS (
    SELECT
        card_id,
        avg(typical) AS category_1_purchase_amount_mean,
        min(typical) AS category_1_purchase_amount_min,
        max(typical) AS category_1_purchase_amount_max,
        stddev_samp(typical) AS category_1_purchase_amount_std
    FROM (
        SELECT card_id, avg(purchase_amount) AS typical
        FROM purchases WHERE category_1 IS NOT NULL GROUP BY card_id, category_1
    )
    GROUP BY card_id
),
installments_purchase_amount AS (
    SELECT
        card_id,
        avg(typical) AS installments_purchase_amount_mean,
        min(typical) AS installments_purchase_amount_min,
        max(typical) AS installments_purchase_amount_max,
        stddev_samp(typical) AS installments_purchase_amount_std
    FROM (
        SELECT card_id, avg(purchase_amount) AS typical
        FROM purchases WHERE installments IS NOT NULL GROUP BY card_id, installments
    )
    GROUP BY card_id
),
city_id_purchase_amount AS (
    SELECT
        card_id,
        avg(typical) AS city_id_purchase_amount_mean,
        min(typical) AS city_id_purchase_amount_min,
        max(typical) AS city_id_purchase_amount_max,
        stddev_samp(typical) AS city_id_purchase_amount_std
    FROM (
        SELECT card_id, avg(purchase_amount) AS typical
        FROM purchases WHERE city_id IS NOT NULL GROUP BY card_id, city_id
    )
    GROUP BY card_id
),
category_1_installments AS (
    SELECT
        card_id,
        avg(typical) AS category_1_installments_mean,
        min(typical) AS category_1_installments_min,
        max(typical) AS category_1_installments_max,
        stddev_samp(typical) AS category_1_installments_std
    FROM (
        SELECT card_id, avg(installments) AS typical
        FROM purchases WHERE category_1 IS NOT NULL GROUP BY card_id, category_1
    )
    GROUP BY card_id
)
SELECT *
FROM category_1_purchase_amount
LEFT JOIN installments_purchase_amount USING (card_id)
LEFT JOIN city_id_purchase_amount USING (card_id)
LEFT JOIN category_1_installments USING (card_id)
