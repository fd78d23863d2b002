-- All merchants of history from the most frequent down.
SELECT merchant_id, count(*) AS row_count, count(*) / sum(count(*)) OVER () AS row_share,
       row_number() OVER (ORDER BY count(*) DESC, merchant_id NULLS LAST) AS sort_position
FROM historical_transactions
WHERE merchant_id IS NOT NULL
GROUP BY merchant_id
