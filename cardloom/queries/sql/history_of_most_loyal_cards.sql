-- The whole history of the 100 most loyal cards.
SELECT purchase.*, target, card_position
FROM (${history}) AS purchase
JOIN (${most_loyal_cards}) USING (card_id)
