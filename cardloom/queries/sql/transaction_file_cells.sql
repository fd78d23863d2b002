-- Each data line of the raw purchase files, field by field, with the faulty ones marked.
WITH lines AS (
    SELECT *,
        list_transform(
            regexp_extract_all(',' || line_text, ',("(?:[^"]|"")*"?|[^,]*)', 1),
            lambda field: if(field[1] = '"', replace(field[2:-2], '""', '"'), field)
        ) AS fields
    FROM transaction_csv_lines
),
cells AS (
    SELECT line.line_id, line.file_name, line.line_no, line.line_text,
           len(line.fields) = len(header.fields) AS fits_header,
           generate_subscripts(header.fields, 1) AS place,
           unnest(header.fields) AS name, nullif(unnest(line.fields), '') AS cell
    FROM lines AS line
    JOIN lines AS header ON header.file_name = line.file_name AND header.line_no = 1
    WHERE line.line_no > 1 AND line.line_text <> ''
)
SELECT *,
    cell IS NOT NULL AND NOT CASE
        WHEN name IN ('merchant_category_id', 'subsector_id', 'city_id', 'state_id',
                      'installments', 'month_lag')
            THEN regexp_full_match(cell, '[+-]?[0-9]+') AND try_cast(cell AS BIGINT) IS NOT NULL
        WHEN name IN ('category_2', 'purchase_amount')
            THEN cell = 'NaN' OR (
                regexp_full_match(cell, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
                AND coalesce(isfinite(try_cast(cell AS DOUBLE)), false))
        WHEN name = 'purchase_date'
            THEN regexp_full_match(cell, '\d{4}-\d\d-\d\d ([01]\d|2[0-3])(:[0-5]\d){2}(\.\d{1,6})?')
                AND try_cast(cell AS TIMESTAMP) IS NOT NULL
        ELSE true
    END AS is_faulty
FROM cells
