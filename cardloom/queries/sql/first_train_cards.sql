-- The first four train cards, by id.
SELECT row_number() OVER (ORDER BY card_id) AS sort_position, * EXCLUDE (card_set, outliers)
FROM (${cards})
WHERE card_set = 'train'
QUALIFY sort_position <= 4
