-- The indicators learned from history, with their ones in both logs.
WITH counts AS (${frequency_tables}),
fitted AS (
    SELECT *, column_name || '_' || regexp_replace(level_text, '\W', '_', 'g') AS plain_name
    FROM counts
    WHERE log_name = 'history' AND level_text IS NOT NULL
      AND column_name IN ('category_2', 'category_3', 'state_id', 'subsector_id')
)
SELECT
    column_name, level_text, fitted.level_position,
    if(row_number() OVER (PARTITION BY lower(plain_name) ORDER BY fitted.level_position) = 1,
       plain_name, plain_name || '_' || fitted.level_position) AS indicator_name,
    fitted.row_count AS history_ones,
    coalesce(in_new.row_count, 0) AS new_ones
FROM fitted
LEFT JOIN (SELECT * FROM counts WHERE log_name = 'new') AS in_new USING (column_name, level_text)
