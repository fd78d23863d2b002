-- All purchases with numeric flags and their age.
SELECT * REPLACE (
    (CASE authorized_flag WHEN 'Y' THEN 1 WHEN 'N' THEN 0 END)::BIGINT AS authorized_flag,
    (CASE category_1 WHEN 'Y' THEN 1 WHEN 'N' THEN 0 END)::BIGINT AS category_1
),
floor((epoch_us(TIMESTAMP '2018-02-01') - epoch_us(purchase_date)) / (30 * 86400e6))::BIGINT
    + month_lag AS month_diff
FROM (${purchases})
