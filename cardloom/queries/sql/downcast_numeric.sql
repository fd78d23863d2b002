-- The narrowest type of each numeric log column, and the bytes that it saves.
WITH ranges AS (
    SELECT log_name, column_name, count(*) AS row_count,
           min(number) AS min_value, max(number) AS max_value,
           if(column_name IN ('category_2', 'purchase_amount'), 'double', 'bigint') AS old_type
    FROM (${logs})
    UNPIVOT INCLUDE NULLS (number FOR column_name IN (
        category_2, merchant_category_id, subsector_id, city_id, state_id, installments,
        purchase_amount, month_lag
    ))
    GROUP BY ALL
)
SELECT
    log_name, column_name, old_type,
    CASE
        WHEN old_type = 'double'
            THEN if(greatest(-min_value, max_value) < 3.4028234663852886e38, 'float', 'double')
        WHEN min_value > -128 AND max_value < 127 THEN 'tinyint'
        WHEN min_value > -32768 AND max_value < 32767 THEN 'smallint'
        WHEN min_value > -2147483648 AND max_value < 2147483647 THEN 'int'
        ELSE 'bigint'
    END AS new_type,
    min_value, max_value,
    row_count * 8 AS old_bytes,
    row_count * CASE new_type WHEN 'tinyint' THEN 1 WHEN 'smallint' THEN 2 WHEN 'int' THEN 4
                              WHEN 'float' THEN 4 ELSE 8 END AS new_bytes
FROM ranges
