-- The approval rate of each card in each log.
SELECT
    log_name, card_id,
    avg(authorized_flag) AS authorized_flag_mean
FROM (${binarize})
WHERE card_id IS NOT NULL
GROUP BY log_name, card_id
