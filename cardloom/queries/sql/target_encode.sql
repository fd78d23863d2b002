-- The outlier rate in train of each card's attributes.
WITH cards AS (${cards})
SELECT
    card_set, card_id, feature_1, feature_2, feature_3,
    (SELECT avg(peer.outliers) FROM cards AS peer
     WHERE peer.feature_1 = card.feature_1)
        AS feature_1_rate,
    (SELECT avg(peer.outliers) FROM cards AS peer
     WHERE peer.feature_2 = card.feature_2)
        AS feature_2_rate,
    (SELECT avg(peer.outliers) FROM cards AS peer
     WHERE peer.feature_3 = card.feature_3)
        AS feature_3_rate
FROM cards AS card
