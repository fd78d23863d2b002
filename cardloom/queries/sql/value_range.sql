-- The lowest and highest loyalty score.
SELECT 'target' AS column_name, min(target) AS min_value, max(target) AS max_value FROM (${cards})
