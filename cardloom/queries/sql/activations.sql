-- All cards with the date that their activation text stands for.
SELECT *,
    CASE
        WHEN regexp_full_match(first_active_month, '\d{4}-\d\d')
            THEN try_strptime(first_active_month, '%Y-%m')
        WHEN regexp_full_match(first_active_month, '\d{4}-\d\d-\d\d')
            THEN try_strptime(first_active_month, '%Y-%m-%d')
    END::DATE AS activated_on
FROM (${cards})
