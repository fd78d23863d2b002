-- The three purchase tables stacked, with NaN as null.
SELECT * REPLACE (
    if(isnan(category_2), NULL, category_2) AS category_2,
    if(isnan(purchase_amount), NULL, purchase_amount) AS purchase_amount
)
FROM (
    SELECT 'history' AS log_name, * FROM historical_transactions
    UNION ALL BY NAME SELECT 'new' AS log_name, * FROM new_merchant_transactions
    UNION ALL BY NAME SELECT 'late' AS log_name, * FROM late_transactions
)
