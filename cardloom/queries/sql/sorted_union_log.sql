-- All purchases, ranked from the largest amount down.
SELECT *, rank() OVER (ORDER BY purchase_amount DESC NULLS LAST) AS amount_rank
FROM (${purchases})
ORDER BY amount_rank
