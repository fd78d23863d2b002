-- All purchases at the 100 merchants with the highest mean amount.
WITH purchases AS (${history}),
best AS (
    SELECT merchant_id, avg(purchase_amount) AS merchant_mean,
           row_number() OVER (ORDER BY avg(purchase_amount) DESC, merchant_id) AS merchant_position
    FROM purchases
    WHERE merchant_id IS NOT NULL AND purchase_amount IS NOT NULL
    GROUP BY merchant_id
    QUALIFY merchant_position <= 100
)
SELECT merchant_id, merchant_position, merchant_mean, card_id, purchase_date, purchase_amount
FROM purchases JOIN best USING (merchant_id)
