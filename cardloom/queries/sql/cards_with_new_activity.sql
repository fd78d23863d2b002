-- Every card with its activity in the new log.
SELECT *
FROM (SELECT card_set, card_id FROM (${cards}))
LEFT JOIN (${new_activity}) USING (card_id)
