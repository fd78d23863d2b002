-- The first five rows of each log.
SELECT
    log_name,
    row_number() OVER (
        PARTITION BY log_name
        ORDER BY card_id, purchase_date, authorized_flag, category_1, category_2, category_3,
                 merchant_id, merchant_category_id, subsector_id, city_id, state_id, installments,
                 purchase_amount, month_lag
    ) AS sort_position,
    * EXCLUDE (log_name)
FROM (${logs})
QUALIFY sort_position <= 5
