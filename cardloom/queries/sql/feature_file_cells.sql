-- The lines of the supplied feature files that fit their header, field by field.
WITH lines AS (
    SELECT *,
        list_transform(
            regexp_extract_all(',' || line_text, ',("(?:[^"]|"")*"?|[^,]*)', 1),
            lambda field: if(field[1] = '"', replace(field[2:-2], '""', '"'), field)
        ) AS fields
    FROM feature_csv_lines
)
SELECT line.line_id, feature_table, line.line_no > 1 AS is_data,
       generate_subscripts(header.fields, 1) AS place,
       unnest(header.fields) AS name, nullif(unnest(line.fields), '') AS cell
FROM lines AS line
JOIN lines AS header USING (feature_table, file_name)
WHERE header.line_no = 1 AND line.line_text <> '' AND len(line.fields) = len(header.fields)
