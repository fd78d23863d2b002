-- All cards of history from the busiest down, with the rows that lack a card.
SELECT card_id, count(*) AS row_count, count(*) / sum(count(*)) OVER () AS row_share,
       row_number() OVER (ORDER BY count(*) DESC, card_id NULLS LAST) AS sort_position
FROM historical_transactions
GROUP BY card_id
