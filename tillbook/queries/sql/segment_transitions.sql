WITH dates AS (SELECT unnest([DATE '2026-02-11', DATE '2026-03-13']) AS as_of_date), rfm AS $rfm
SELECT coalesce(e.segment, 'Unscored') AS from_segment, l.segment AS to_segment, count(*) AS customers,
    count(*) / sum(count(*)) OVER (PARTITION BY e.segment) AS share_of_from,
    sum((l.monetary_90d - coalesce(e.monetary_90d, 0))::DECIMAL(38, 2))::DOUBLE AS monetary_change
FROM (FROM rfm WHERE as_of_date = DATE '2026-03-13') l
LEFT JOIN (FROM rfm WHERE as_of_date = DATE '2026-02-11') e ON e.user_id IS NOT DISTINCT FROM l.user_id
GROUP BY e.segment, l.segment
