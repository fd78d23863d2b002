-- Every card with its approval rate, monthly profile and new-purchase features.
SELECT *
FROM (SELECT card_set, card_id FROM (${cards}))
LEFT JOIN (${approval_rate}) USING (card_id)
LEFT JOIN (${period_profile}) USING (card_id)
LEFT JOIN (${successive_bundle}) USING (card_id)
