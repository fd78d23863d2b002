-- All purchases with numeric flags, their age, and defaults filled in.
SELECT * REPLACE (
    coalesce(category_2, 1) AS category_2,
    coalesce(category_3, 'A') AS category_3,
    coalesce(merchant_id, 'M_ID_00a6ca8a8a') AS merchant_id
)
FROM (${unimputed_purchases})
