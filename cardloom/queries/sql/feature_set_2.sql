-- Every card with the 83 calendar, recency and outlier-rate features.
WITH profiles AS (
    SELECT *
    FROM (${calendar_profile})
    JOIN (
        SELECT log_name, card_id, purchase_date_diff, purchase_date_average, purchase_date_uptonow
        FROM (${card_activity})
    ) USING (log_name, card_id)
),
encoded AS (
    SELECT card_set, card_id, first_active_month,
           feature_1_rate AS feature_1, feature_2_rate AS feature_2, feature_3_rate AS feature_3,
           target, outliers, elapsed_time
    FROM (${load_cards}) JOIN (${target_encode}) USING (card_set, card_id)
)
SELECT
    * REPLACE (
        epoch_us(hist_purchase_date_max) / 1e6 AS hist_purchase_date_max,
        epoch_us(hist_purchase_date_min) / 1e6 AS hist_purchase_date_min,
        epoch_us(new_hist_purchase_date_max) / 1e6 AS new_hist_purchase_date_max,
        epoch_us(new_hist_purchase_date_min) / 1e6 AS new_hist_purchase_date_min
    ),
    floor((epoch_us(hist_purchase_date_min) - epoch_us(first_active_month::TIMESTAMP))
        / 86400e6)::BIGINT AS hist_first_buy,
    floor((epoch_us(new_hist_purchase_date_min) - epoch_us(first_active_month::TIMESTAMP))
        / 86400e6)::BIGINT AS new_hist_first_buy,
    hist_card_id_size + new_hist_card_id_size AS card_id_total,
    hist_purchase_amount_sum + new_hist_purchase_amount_sum AS purchase_amount_total,
    isodow(first_active_month) - 1 AS dayofweek,
    weekofyear(first_active_month) AS weekofyear,
    month(first_active_month) AS month
FROM encoded
LEFT JOIN (
    SELECT card_id,
        COLUMNS(* EXCLUDE (log_name, card_id))
            AS 'hist_\0'
    FROM profiles WHERE log_name = 'history'
) USING (card_id)
LEFT JOIN (
    SELECT card_id,
        COLUMNS(* EXCLUDE (log_name, card_id, authorized_flag_sum, authorized_flag_mean))
            AS 'new_hist_\0'
    FROM profiles WHERE log_name = 'new'
) USING (card_id)
