-- The train cards from the highest loyalty score down.
SELECT * EXCLUDE (card_set, outliers)
FROM (${cards})
WHERE card_set = 'train'
ORDER BY target DESC NULLS LAST, card_id
