-- The test cards with activation dates and ages.
SELECT card_id, first_active_month, feature_1, feature_2, feature_3, elapsed_time
FROM (${load_cards})
WHERE card_set = 'test'
