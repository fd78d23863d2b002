-- Every card's first-purchase delay, span, rhythm and recency in both logs, with totals.
WITH activity AS (${card_activity})
SELECT
    card_set, card_id,
    hist_card_id_size,
    floor((epoch_us(hist_purchase_date_min) - epoch_us(first_active_month::TIMESTAMP))
        / 86400e6)::BIGINT AS hist_first_buy,
    hist_purchase_date_diff, hist_purchase_date_average, hist_purchase_date_uptonow,
    new_hist_card_id_size,
    floor((epoch_us(new_hist_purchase_date_min) - epoch_us(first_active_month::TIMESTAMP))
        / 86400e6)::BIGINT AS new_hist_first_buy,
    new_hist_purchase_date_diff, new_hist_purchase_date_average, new_hist_purchase_date_uptonow,
    hist_card_id_size + new_hist_card_id_size AS card_id_total,
    hist_purchase_amount_sum + new_hist_purchase_amount_sum AS purchase_amount_total
FROM (${load_cards})
LEFT JOIN (
    SELECT card_id,
        COLUMNS(* EXCLUDE (log_name, card_id))
            AS 'hist_\0'
    FROM activity WHERE log_name = 'history'
) USING (card_id)
LEFT JOIN (
    SELECT card_id,
        COLUMNS(* EXCLUDE (log_name, card_id))
            AS 'new_hist_\0'
    FROM activity WHERE log_name = 'new'
) USING (card_id)
