-- The exact number of each subsector's distinct cards, per month and to date.
SELECT DISTINCT
    subsector_id, month_start,
    count(*) OVER this_month AS transactions_count,
    count(DISTINCT card_id) OVER this_month AS month_cards,
    count(DISTINCT card_id) OVER (PARTITION BY subsector_id ORDER BY month_start) AS cards_to_date
FROM (SELECT *, date_trunc('month', purchase_date)::DATE AS month_start FROM (${logs}))
WHERE card_id IS NOT NULL AND subsector_id IS NOT NULL AND purchase_date IS NOT NULL
WINDOW this_month AS (PARTITION BY subsector_id, month_start)
