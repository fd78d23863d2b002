-- The frequency tables of train and test cards, and their distance.
WITH described AS (
    SELECT card_set, feature_1, feature_2, feature_3,
        (SELECT count(DISTINCT month_lag) FROM historical_transactions AS purchase
         WHERE purchase.card_id = card.card_id) AS active_months
    FROM (${cards}) AS card
),
shares AS (
    SELECT
        column_name, level_value,
        count(*) FILTER (card_set = 'train') AS train_count,
        count(*) FILTER (card_set = 'test') AS test_count,
        train_count / (SELECT nullif(count(*), 0) FROM train_cards) AS train_share,
        test_count / (SELECT nullif(count(*), 0) FROM test_cards) AS test_share
    FROM described
    UNPIVOT INCLUDE NULLS (level_value FOR column_name IN (COLUMNS(* EXCLUDE (card_set))))
    GROUP BY column_name, level_value
)
SELECT *, sum(abs(train_share - test_share)) OVER (PARTITION BY column_name) / 2 AS shift
FROM shares
