-- One feature row per user of the event log.
WITH log AS (
    SELECT * REPLACE (if(isnan(value), NULL, value) AS value) FROM events WHERE user_id IS NOT NULL
),
direct AS (
    SELECT
        user_id,
        count(*) AS events_count,
        count(DISTINCT event_type) AS event_type_nunique,
        count(DISTINCT hour(ts)) AS hour_nunique,
        avg(coalesce(isodow(ts) >= 6, false)::INT) AS weekend_mean,
        coalesce(sum(value), 0) AS value_sum,
        avg(value) AS value_mean,
        max(value) AS value_max,
        min(value) AS value_min,
        stddev_samp(value) AS value_std,
        (epoch_us(max(ts)) - epoch_us(min(ts))) / 1e6 AS ts_ptp
    FROM log
    GROUP BY user_id
),
daily AS (
    SELECT user_id, avg(size) AS daily_count_mean, stddev_samp(size) AS daily_count_std
    FROM (SELECT user_id, count(*) AS size FROM log WHERE ts IS NOT NULL GROUP BY user_id, ts::DATE)
    GROUP BY user_id
),
by_type AS (
    SELECT
        user_id,
        avg(typical) AS event_type_value_mean,
        stddev_samp(typical) AS event_type_value_std
    FROM (
        SELECT user_id, avg(value) AS typical
        FROM log WHERE event_type IS NOT NULL GROUP BY user_id, event_type
    )
    GROUP BY user_id
)
SELECT * FROM direct LEFT JOIN daily USING (user_id) LEFT JOIN by_type USING (user_id)
