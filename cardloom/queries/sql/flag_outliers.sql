-- The outlier flag of each train card.
SELECT card_id, outliers FROM (${cards}) WHERE card_set = 'train'
