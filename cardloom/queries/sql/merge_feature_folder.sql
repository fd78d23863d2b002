-- All cards with the columns of every supplied feature table.
WITH cells AS (
    SELECT *,
        if(regexp_full_match(cell, '[+-]?\d+'), try_cast(cell AS BIGINT), NULL) AS whole,
        if(regexp_full_match(cell, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?'),
           try_cast(cell AS DOUBLE), NULL) AS number
    FROM (${feature_file_cells})
    WHERE is_data
),
app_usage AS (
    SELECT
        max(cell) FILTER (name = 'card_id') AS card_id,
        max(whole) FILTER (name = 'app_logins') AS app_logins,
        max(number) FILTER (name = 'app_minutes') AS app_minutes
    FROM cells WHERE feature_table = 'app_usage' GROUP BY line_id
),
credit_line AS (
    SELECT
        max(cell) FILTER (name = 'card_id') AS card_id,
        max(whole) FILTER (name = 'limit_cents') AS limit_cents,
        max(number) FILTER (name = 'utilization') AS utilization,
        max(cell) FILTER (name = 'risk_band') AS risk_band
    FROM cells WHERE feature_table = 'credit_line' GROUP BY line_id
),
help_desk AS (
    SELECT
        max(cell) FILTER (name = 'card_id') AS card_id,
        max(whole) FILTER (name = 'help_calls') AS help_calls,
        max(number) FILTER (name = 'satisfaction') AS satisfaction,
        max(number) FILTER (name = 'retired_rating') AS retired_rating
    FROM cells WHERE feature_table = 'help_desk' GROUP BY line_id
)
SELECT *
FROM (SELECT card_set, card_id FROM (${cards}))
LEFT JOIN app_usage USING (card_id)
LEFT JOIN credit_line USING (card_id)
LEFT JOIN help_desk USING (card_id)
