-- The accepted lines of the raw purchase files, as typed rows.
SELECT
    file_name,
    max(cell) FILTER (name = 'card_id') AS card_id,
    max(cell) FILTER (name = 'authorized_flag') AS authorized_flag,
    max(cell) FILTER (name = 'category_1') AS category_1,
    nullif(max(cell) FILTER (name = 'category_2'), 'NaN')::DOUBLE AS category_2,
    max(cell) FILTER (name = 'category_3') AS category_3,
    max(cell) FILTER (name = 'merchant_id') AS merchant_id,
    (max(cell) FILTER (name = 'merchant_category_id'))::BIGINT AS merchant_category_id,
    (max(cell) FILTER (name = 'subsector_id'))::BIGINT AS subsector_id,
    (max(cell) FILTER (name = 'city_id'))::BIGINT AS city_id,
    (max(cell) FILTER (name = 'state_id'))::BIGINT AS state_id,
    (max(cell) FILTER (name = 'installments'))::BIGINT AS installments,
    nullif(max(cell) FILTER (name = 'purchase_amount'), 'NaN')::DOUBLE AS purchase_amount,
    (max(cell) FILTER (name = 'purchase_date'))::TIMESTAMP AS purchase_date,
    (max(cell) FILTER (name = 'month_lag'))::BIGINT AS month_lag
FROM (${transaction_file_cells})
GROUP BY line_id, file_name
HAVING bool_and(fits_header AND NOT is_faulty)
