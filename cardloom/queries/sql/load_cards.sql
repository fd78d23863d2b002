-- All cards with activation dates, ages and the outlier flag.
SELECT card_set, card_id, activated_on AS first_active_month,
       DATE '2018-02-01' - activated_on AS elapsed_time,
       feature_1, feature_2, feature_3, target, outliers
FROM (${activations})
