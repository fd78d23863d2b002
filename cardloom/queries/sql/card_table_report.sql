-- Fill, cardinality, level frequencies and label range of the train cards.
WITH cells AS (
    SELECT column_name, cell
    FROM (
        SELECT COLUMNS(* EXCLUDE (card_set, outliers))::VARCHAR
        FROM (${cards}) WHERE card_set = 'train'
    )
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
)
SELECT column_name, 'row_count' AS measure, count(*)::DOUBLE AS figure FROM cells GROUP BY ALL
UNION ALL SELECT column_name, 'non_null_count', count(cell) FROM cells GROUP BY ALL
UNION ALL SELECT column_name, 'has_null', max((cell IS NULL)::INT) FROM cells GROUP BY ALL
UNION ALL SELECT column_name, 'cardinality', count(*) FROM (SELECT DISTINCT * FROM cells) GROUP BY 1
UNION ALL SELECT column_name, 'count_' || coalesce(cell, 'null'), count(*)
          FROM cells WHERE column_name LIKE 'feature%' GROUP BY ALL
UNION ALL SELECT column_name, 'min', min_value FROM (${value_range})
UNION ALL SELECT column_name, 'max', max_value FROM (${value_range})
