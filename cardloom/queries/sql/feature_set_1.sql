-- Every card with the 187 spending features.
WITH profiles AS (${transaction_profile})
SELECT *
FROM (SELECT card_set, card_id FROM (${cards}))
LEFT JOIN (${successive_bundle}) USING (card_id)
LEFT JOIN (SELECT card_id, authorized_flag_mean FROM (${approval_rate})) USING (card_id)
LEFT JOIN (
    SELECT card_id, COLUMNS(* EXCLUDE (segment, card_id)) AS 'auth_\0'
    FROM profiles WHERE segment = 'authorized'
) USING (card_id)
LEFT JOIN (${period_profile}) USING (card_id)
LEFT JOIN (
    SELECT card_id, COLUMNS(* EXCLUDE (segment, card_id)) AS 'hist_\0'
    FROM profiles WHERE segment = 'declined'
) USING (card_id)
LEFT JOIN (
    SELECT card_id, COLUMNS(* EXCLUDE (segment, card_id)) AS 'new_\0'
    FROM profiles WHERE segment = 'new'
) USING (card_id)
