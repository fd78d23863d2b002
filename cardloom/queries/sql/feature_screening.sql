-- Coverage, range, spread and label correlation of the 187 spending features.
SELECT
    feature,
    count(number) AS non_null_count,
    count(*) - count(number) AS null_count,
    min(number) AS min_value,
    max(number) AS max_value,
    avg(number) AS mean_value,
    stddev_samp(number) AS std_value,
    if(std_value >= 1e-9 AND stddev_samp(target) FILTER (number IS NOT NULL) >= 1e-9,
       corr(number, target), NULL) AS target_correlation
FROM (
    SELECT * EXCLUDE (card_id, feature_1, feature_2, feature_3, elapsed_time)
    FROM (${select_features})
)
UNPIVOT INCLUDE NULLS (number FOR feature IN (COLUMNS(* EXCLUDE (target))))
GROUP BY feature
