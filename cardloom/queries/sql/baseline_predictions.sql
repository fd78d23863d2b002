-- Each card scored by the mean label of its peers.
WITH scored AS (
    SELECT card_set, card_id, target,
           coalesce(avg(target) OVER peers, avg(target) OVER everyone) AS prediction
    FROM (${cards})
    WHERE card_set = 'test' OR target IS NOT NULL
    WINDOW
        peers AS (PARTITION BY feature_1, feature_2, feature_3
                  ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING EXCLUDE CURRENT ROW),
        everyone AS (ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING EXCLUDE CURRENT ROW)
)
SELECT *, sqrt(avg((prediction - target) ** 2) OVER ()) AS pooled_rmse FROM scored
