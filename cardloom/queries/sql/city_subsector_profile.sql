-- The trade of each subsector in each city.
SELECT
    city_id, subsector_id,
    count(*) AS card_id_size,
    count(DISTINCT card_id) AS card_id_nunique,
    count(DISTINCT merchant_id) AS merchant_id_nunique,
    coalesce(sum(purchase_amount), 0) AS purchase_amount_sum,
    avg(purchase_amount) AS purchase_amount_mean,
    var_samp(purchase_amount) AS purchase_amount_var,
    max(installments) AS installments_max,
    max(installments) - min(installments) AS installments_ptp
FROM (${logs})
WHERE city_id IS NOT NULL AND subsector_id IS NOT NULL
GROUP BY city_id, subsector_id
