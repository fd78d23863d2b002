-- Train and test cards stacked, with NaN as null and the outlier flag of train.
SELECT 'train' AS card_set, * REPLACE (if(isnan(target), NULL, target) AS target),
       coalesce(target < -30, false)::BIGINT AS outliers
FROM train_cards
UNION ALL BY NAME
SELECT 'test' AS card_set, * FROM test_cards
