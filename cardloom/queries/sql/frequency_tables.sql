-- The levels of the discrete columns in both logs, counted and in level order.
WITH logs AS (${logs}),
levels (log_name, column_name, number, word) AS (
    SELECT log_name, 'authorized_flag', NULL::DOUBLE, authorized_flag FROM logs
    UNION ALL
    SELECT log_name, 'category_1', NULL::DOUBLE, category_1 FROM logs
    UNION ALL
    SELECT log_name, 'category_2', category_2, NULL FROM logs
    UNION ALL
    SELECT log_name, 'category_3', NULL::DOUBLE, category_3 FROM logs
    UNION ALL
    SELECT log_name, 'installments', installments, NULL FROM logs
    UNION ALL
    SELECT log_name, 'month_lag', month_lag, NULL FROM logs
    UNION ALL
    SELECT log_name, 'state_id', state_id, NULL FROM logs
    UNION ALL
    SELECT log_name, 'subsector_id', subsector_id, NULL FROM logs
)
SELECT
    log_name, column_name,
    row_number() OVER (
        PARTITION BY log_name, column_name ORDER BY number NULLS LAST, word NULLS LAST
    ) AS level_position,
    coalesce(word, regexp_replace(number::VARCHAR, '\.0$', '')) AS level_text,
    count(*) AS row_count
FROM levels
GROUP BY log_name, column_name, number, word
