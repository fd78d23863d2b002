-- Daily volume and approval rate of train, test and unlisted cards.
SELECT
    purchase_date::DATE AS purchase_day,
    CASE WHEN card_id IN (SELECT card_id FROM train_cards) THEN 'train'
         WHEN card_id IN (SELECT card_id FROM test_cards) THEN 'test'
         ELSE 'unlisted' END AS card_set,
    count(*) AS transactions_count,
    avg(authorized_flag) AS authorized_flag_mean,
    coalesce(sum(purchase_amount) FILTER (authorized_flag = 1), 0) AS approved_amount_sum
FROM (${binarize})
WHERE log_name = 'history' AND purchase_date IS NOT NULL
GROUP BY 1, 2
