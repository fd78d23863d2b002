-- Accepted, rejected and empty lines of each raw purchase file.
SELECT file_name, coalesce(accepted, 0) AS accepted_count, coalesce(rejected, 0) AS rejected_count,
       empty_count, purchase_date_min, purchase_date_max
FROM (
    SELECT file_name, count(*) FILTER (line_no > 1 AND line_text = '') AS empty_count
    FROM transaction_csv_lines GROUP BY file_name
)
LEFT JOIN (
    SELECT file_name, count(*) AS accepted,
           min(purchase_date) AS purchase_date_min, max(purchase_date) AS purchase_date_max
    FROM (${ingest_transaction_files}) GROUP BY file_name
) USING (file_name)
LEFT JOIN (
    SELECT file_name, count(*) AS rejected FROM (${validate_transaction_files}) GROUP BY file_name
) USING (file_name)
