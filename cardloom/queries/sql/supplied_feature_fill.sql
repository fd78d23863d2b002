-- The columns of the supplied feature tables, and how filled they are.
SELECT feature_table, column_name, row_count,
       count(*) FILTER (is_data AND cell NOT NULL AND (cell <> 'NaN' OR inferred_type = 'string'))
           AS non_null_count
FROM (${infer_csv_schema})
JOIN (SELECT *, name AS column_name FROM (${feature_file_cells})) USING (feature_table, column_name)
GROUP BY ALL
