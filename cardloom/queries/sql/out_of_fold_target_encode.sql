-- The outlier rates of each card's attributes, outside its own fold.
WITH cards AS (
    SELECT card.*, folds.fold
    FROM (${cards}) AS card
    LEFT JOIN (${stratified_kfold}) AS folds ON card_set = 'train' AND folds.card_id = card.card_id
)
SELECT
    card_set, card_id, feature_1, feature_2, feature_3, outliers, fold,
    (SELECT avg(peer.outliers) FROM cards AS peer
     WHERE peer.feature_1 = card.feature_1 AND peer.fold <> coalesce(card.fold, 0))
        AS feature_1_rate,
    (SELECT avg(peer.outliers) FROM cards AS peer
     WHERE peer.feature_2 = card.feature_2 AND peer.fold <> coalesce(card.fold, 0))
        AS feature_2_rate,
    (SELECT avg(peer.outliers) FROM cards AS peer
     WHERE peer.feature_3 = card.feature_3 AND peer.fold <> coalesce(card.fold, 0))
        AS feature_3_rate
FROM cards AS card
