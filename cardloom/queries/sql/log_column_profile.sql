-- Filled values, distinct values and range of every column of both logs.
WITH cells AS (
    SELECT log_name, column_name, cell,
        CASE
            WHEN column_name = 'purchase_date' THEN epoch_us(cell::TIMESTAMP) / 1e6
            WHEN column_name NOT IN (
                'card_id', 'authorized_flag', 'category_1', 'category_3', 'merchant_id'
            ) THEN cell::DOUBLE
        END AS number
    FROM (SELECT COLUMNS(*)::VARCHAR FROM (${logs}))
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (log_name))))
)
SELECT
    log_name, column_name,
    count(*) AS row_count,
    count(cell) AS non_null_count,
    non_null_count < row_count AS has_null,
    count(DISTINCT cell) + has_null::BIGINT AS cardinality,
    min(number) AS min_value,
    max(number) AS max_value
FROM cells
GROUP BY log_name, column_name
