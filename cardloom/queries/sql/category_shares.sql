-- Each card's share of approved purchases in each merchant category.
SELECT *,
    level_count / transactions_count AS share_mean,
    sqrt(
        (level_count * (1 - share_mean) ** 2 + (transactions_count - level_count) * share_mean ** 2)
        / nullif(transactions_count - 1, 0)
    ) AS share_std
FROM (
    SELECT card_id, merchant_category_id, count(*) AS level_count,
           (sum(count(*)) OVER (PARTITION BY card_id))::BIGINT AS transactions_count
    FROM historical_transactions
    WHERE authorized_flag = 'Y' AND card_id IS NOT NULL
    GROUP BY card_id, merchant_category_id
)
WHERE merchant_category_id IS NOT NULL
