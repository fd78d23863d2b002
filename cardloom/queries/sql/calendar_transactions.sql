-- The calendar fields and the age of every purchase.
SELECT
    log_name, card_id, purchase_date, month_lag,
    year(purchase_date) AS year,
    month(purchase_date) AS month,
    weekofyear(purchase_date) AS weekofyear,
    isodow(purchase_date) - 1 AS dayofweek,
    hour(purchase_date) AS hour,
    coalesce(isodow(purchase_date) >= 6, false)::BIGINT AS weekend,
    floor((epoch_us(TIMESTAMP '2018-02-01') - epoch_us(purchase_date)) / 86400e6)::BIGINT
        AS elapsed_days,
    floor(elapsed_days / 30)::BIGINT + month_lag AS month_diff
FROM (${logs})
