-- Both logs with their flags as 1 and 0.
SELECT * REPLACE (
    (CASE authorized_flag WHEN 'Y' THEN 1 WHEN 'N' THEN 0 END)::BIGINT AS authorized_flag,
    (CASE category_1 WHEN 'Y' THEN 1 WHEN 'N' THEN 0 END)::BIGINT AS category_1
)
FROM (${logs})
