-- The rows of each card in each log.
SELECT
    log_name, card_id,
    count(*) AS transactions_count
FROM (${logs})
WHERE card_id IS NOT NULL
GROUP BY log_name, card_id
