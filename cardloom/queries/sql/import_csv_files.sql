-- Each CSV file's records, by how their fields fit its header.
WITH lines AS (
    SELECT *, regexp_extract_all(',' || line_text, ',("(?:[^"]|"")*"?|[^,]*)', 1) AS fields
    FROM (
        SELECT 'transaction_csv_lines' AS source_table, file_name, line_no, line_text
        FROM transaction_csv_lines
        UNION ALL
        SELECT 'feature_csv_lines', file_name, line_no, line_text FROM feature_csv_lines
    )
), records AS (
    SELECT source_table, file_name, line.line_no, len(header.fields) AS column_count,
           line.line_no > 1 AND line.line_text <> '' AS is_record,
           len(line.fields) - len(header.fields) AS surplus,
           len(list_filter(line.fields, lambda f: f IN ('', 'NaN', '""', '"NaN"'))) AS blanks
    FROM lines AS line
    JOIN lines AS header USING (source_table, file_name)
    WHERE header.line_no = 1
), files AS (
    SELECT source_table, file_name, column_count,
           count(*) FILTER (is_record) AS record_count,
           count(*) FILTER (is_record AND surplus < 0) AS short_count,
           count(*) FILTER (is_record AND surplus > 0) AS long_count,
           min(line_no) FILTER (is_record AND surplus > 0) AS first_long_line,
           sum(if(is_record AND surplus <= 0, blanks - surplus, 0))::BIGINT AS missing_count
    FROM records
    GROUP BY ALL
)
SELECT source_table, file_name, if(long_count > 0, 'refused', 'loaded') AS status,
       * EXCLUDE (source_table, file_name), if(long_count > 0, 0, record_count) AS stored_rows
FROM files
