-- The snapshots with exact cut-offs, scores and segments.
WITH measured AS (
    SELECT *, days_since_last_order AS recency_days, orders_last_90d AS frequency_90d,
        spend_last_90d AS monetary_90d
    FROM $snapshots
), cutoffs AS (
    SELECT as_of_date,
        list_select(recencies, positions) AS recency_cutoffs,
        list_select(frequencies, positions) AS frequency_cutoffs,
        list_select(spends, positions) AS monetary_cutoffs
    FROM (
        SELECT as_of_date, list_sort(list(recency_days)) AS recencies,
            list_sort(list(frequency_90d)) AS frequencies, list_sort(list(monetary_90d)) AS spends,
            count(*) AS n, [(n + 4) // 5, (2 * n + 4) // 5, (3 * n + 4) // 5, (4 * n + 4) // 5] AS positions
        FROM measured GROUP BY as_of_date
    )
)
SELECT *,
    (5 - len([c FOR c IN recency_cutoffs IF c < recency_days]))::INT AS r_score,
    (1 + len([c FOR c IN frequency_cutoffs IF c < frequency_90d]))::INT AS f_score,
    (1 + len([c FOR c IN monetary_cutoffs IF c < monetary_90d]))::INT AS m_score,
    CASE WHEN least(r_score, f_score, m_score) >= 4 THEN 'VIP'
         WHEN greatest(r_score, f_score) <= 2 THEN 'Churn_Risk'
         WHEN f_score <= 2 AND r_score >= 4 THEN 'New_or_Returning'
         ELSE 'Regular' END AS segment
FROM measured JOIN cutoffs USING (as_of_date)
