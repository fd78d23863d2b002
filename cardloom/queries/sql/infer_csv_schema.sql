-- The column types of the supplied feature tables, from all of their values.
SELECT
    feature_table, name AS column_name, place AS column_position,
    CASE
        WHEN bool_and(regexp_full_match(cell, '[+-]?[0-9]+') AND try_cast(cell AS BIGINT) NOT NULL)
            FILTER (is_data AND cell <> 'NaN') THEN 'bigint'
        WHEN bool_or(NOT regexp_full_match(cell, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?'))
            FILTER (is_data AND cell <> 'NaN') THEN 'string'
        ELSE 'double'
    END AS inferred_type,
    count(*) FILTER (is_data) AS row_count,
    count(*) FILTER (is_data AND coalesce(cell, 'NaN') = 'NaN') AS missing_count
FROM (${feature_file_cells})
GROUP BY feature_table, name, place
