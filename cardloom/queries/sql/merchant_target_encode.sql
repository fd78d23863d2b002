-- Per card, the outlier rates among the other customers of its merchants, pair by pair.
WITH visits AS (
    SELECT DISTINCT card_id, merchant_id FROM historical_transactions WHERE merchant_id IS NOT NULL
),
customers AS (SELECT * FROM visits JOIN (${flag_outliers}) USING (card_id)),
rates AS (
    SELECT visits.card_id, avg(other.outliers) AS rate
    FROM visits
    LEFT JOIN customers AS other
        ON other.merchant_id = visits.merchant_id AND other.card_id <> visits.card_id
    GROUP BY visits.card_id, visits.merchant_id
)
SELECT card_set, card.card_id, count(rates.card_id) AS merchant_count, count(rate) AS rated_count,
       avg(rate) AS rate_mean, max(rate) AS rate_max
FROM (${cards}) AS card
LEFT JOIN rates ON rates.card_id = card.card_id
GROUP BY ALL
