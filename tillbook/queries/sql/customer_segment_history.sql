WITH dates AS $last_30_days, runs AS (
    SELECT user_id, segment, min(as_of_date) AS valid_from, max(as_of_date) AS last_day
    FROM (
        SELECT *, as_of_date - (row_number() OVER (PARTITION BY user_id, segment ORDER BY as_of_date))::INT AS run
        FROM $rfm
    )
    GROUP BY user_id, segment, run
)
SELECT user_id, valid_from, nullif(last_day, DATE '2026-03-13') AS valid_to, segment,
    lag(segment) OVER (PARTITION BY user_id ORDER BY valid_from) AS previous_segment
FROM runs
