-- Cards and purchases per combination of the tables that hold a card id.
SELECT
    train IS NOT NULL AS in_train, test IS NOT NULL AS in_test,
    old_rows IS NOT NULL AS in_history, fresh_rows IS NOT NULL AS in_new,
    count(*) AS card_count,
    coalesce(sum(old_rows), 0)::BIGINT AS history_rows,
    coalesce(sum(fresh_rows), 0)::BIGINT AS new_rows,
    coalesce(max(old_rows), 0) AS largest_history,
    min(card_id) AS example_card_id
FROM (SELECT card_id, true AS train FROM train_cards)
FULL JOIN (SELECT card_id, true AS test FROM test_cards) USING (card_id)
FULL JOIN (SELECT card_id, count(*) AS old_rows FROM historical_transactions GROUP BY card_id)
    USING (card_id)
FULL JOIN (SELECT card_id, count(*) AS fresh_rows FROM new_merchant_transactions GROUP BY card_id)
    USING (card_id)
WHERE card_id IS NOT NULL
GROUP BY ALL
