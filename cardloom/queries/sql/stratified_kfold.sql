-- The train cards dealt into five folds, class by class.
SELECT card_id, outliers,
       (row_number() OVER (ORDER BY outliers, md5('15:' || card_id), card_id) - 1) % 5 + 1 AS fold
FROM (${flag_outliers})
