-- Each card's approved and declined attempts, and the share that was approved.
SELECT
    card_id,
    count(*) AS transactions_count,
    count(*) FILTER (authorized_flag = 'Y') AS approved_count,
    count(*) FILTER (authorized_flag = 'N') AS declined_count,
    approved_count / nullif(approved_count + declined_count, 0) AS authorized_flag_mean
FROM historical_transactions
WHERE card_id IS NOT NULL
GROUP BY card_id
