-- Every faulty line of the raw purchase files, with its reason.
SELECT line_id, file_name, line_no,
       if(fits_header, arg_min(name, place) FILTER (is_faulty), 'field_count') AS reason, line_text
FROM (${transaction_file_cells})
GROUP BY line_id, file_name, line_no, line_text, fits_header
HAVING reason IS NOT NULL
