WITH dates AS $month_ends, measured AS (
    SELECT as_of_date, unnest(['recency_days', 'frequency_90d', 'monetary_90d']) AS measure,
        unnest([days_since_last_order::DOUBLE, orders_last_90d::DOUBLE, spend_last_90d::DOUBLE]) AS figure
    FROM $snapshots
), sorted AS (
    SELECT as_of_date, measure, count(*) AS customers, list(figure ORDER BY figure) AS figures
    FROM measured GROUP BY as_of_date, measure
), cut AS (
    SELECT as_of_date, customers, measure, n::INT AS quintile, figures[(n * customers + 4) // 5] AS cutoff
    FROM sorted, range(1, 5) t(n)
)
SELECT *, round(cutoff - lag(cutoff) OVER (PARTITION BY measure, quintile ORDER BY as_of_date), 2) AS change,
    cutoff IS NOT DISTINCT FROM lag(cutoff) OVER (PARTITION BY as_of_date, measure ORDER BY quintile) AS tied
FROM cut
