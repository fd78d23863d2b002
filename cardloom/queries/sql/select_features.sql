-- The labelled cards with their label and the 191 model inputs.
SELECT * EXCLUDE (card_set)
FROM (
    SELECT card_set, card_id, target, feature_1, feature_2, feature_3, elapsed_time
    FROM (${load_cards})
    WHERE target IS NOT NULL
)
JOIN (${feature_set_1}) USING (card_set, card_id)
