-- The distinct merchants, trades and places of each card in each log.
SELECT
    log_name, card_id,
    count(DISTINCT merchant_id) AS merchant_id_nunique,
    count(DISTINCT merchant_category_id) AS merchant_category_id_nunique,
    count(DISTINCT state_id) AS state_id_nunique,
    count(DISTINCT city_id) AS city_id_nunique,
    count(DISTINCT subsector_id) AS subsector_id_nunique
FROM (${logs})
WHERE card_id IS NOT NULL
GROUP BY log_name, card_id
