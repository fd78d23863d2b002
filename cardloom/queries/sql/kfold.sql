-- The train cards dealt into five folds, in the order of a seeded hash.
SELECT card_id, (row_number() OVER (ORDER BY md5('15:' || card_id), card_id) - 1) % 5 + 1 AS fold
FROM train_cards
