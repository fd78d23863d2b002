-- The 100 cards with the highest loyalty score.
SELECT row_number() OVER (ORDER BY target DESC, card_id) AS card_position, card_id, target
FROM (${cards})
WHERE target IS NOT NULL
QUALIFY card_position <= 100
