-- The baseline's predictions for the test cards.
SELECT card_id, prediction AS target FROM (${baseline_predictions}) WHERE card_set = 'test'
