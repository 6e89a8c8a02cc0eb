WITH dates AS $today, limits AS (SELECT * FROM $rfm LIMIT 1), lists AS (
    SELECT 'recency_days' AS measure, recency_cutoffs::DOUBLE[] AS cutoffs FROM limits
    UNION ALL SELECT 'frequency_90d', frequency_cutoffs FROM limits
    UNION ALL SELECT 'monetary_90d', monetary_cutoffs FROM limits
)
SELECT measure, unnest([1, 2, 3, 4]) AS quintile, unnest(cutoffs) AS cutoff FROM lists
