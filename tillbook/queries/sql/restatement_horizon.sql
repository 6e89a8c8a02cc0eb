WITH states AS (
    SELECT DATE '2026-03-12' AS sent_on, * FROM $order_table
    UNION ALL (WITH "extract" AS (SELECT DATE '2026-03-13') SELECT (FROM "extract"), * FROM $changed_orders)
    UNION ALL (WITH "extract" AS (SELECT DATE '2026-03-14') SELECT (FROM "extract"), * FROM $changed_orders)
    UNION ALL (WITH "extract" AS (SELECT DATE '2026-03-15') SELECT (FROM "extract"), * FROM $changed_orders)
    UNION ALL (WITH "extract" AS (SELECT DATE '2026-03-16') SELECT (FROM "extract"), * FROM $changed_orders)
    UNION ALL (WITH "extract" AS (SELECT DATE '2026-03-17') SELECT (FROM "extract"), * FROM $changed_orders)
    UNION ALL (WITH "extract" AS (SELECT DATE '2026-03-18') SELECT (FROM "extract"), * FROM $changed_orders)
    UNION ALL (WITH "extract" AS (SELECT DATE '2026-03-19') SELECT (FROM "extract"), * FROM $changed_orders)
    UNION ALL (WITH "extract" AS (SELECT DATE '2026-03-20') SELECT (FROM "extract"), * FROM $changed_orders)
), corrections AS (
    SELECT sent_on - order_date AS days_late, abs(sum(sign * net_order_revenue::DECIMAL(24, 2))) AS amount
    FROM (SELECT *, 1 AS sign FROM states UNION ALL SELECT * REPLACE (sent_on + 1 AS sent_on), -1 FROM states)
    WHERE sent_on BETWEEN DATE '2026-03-13' AND DATE '2026-03-20' AND order_date IS NOT NULL
    GROUP BY order_id, sent_on, order_date HAVING sum(sign) <> 0 OR amount <> 0
), late AS (
    SELECT unnest([0, 1, 3, 7, 14, 30, 60, 90, 180, 365]) AS horizon_days, * FROM corrections
)
SELECT horizon_days,
    count(*) FILTER (days_late <= horizon_days) AS orders_caught,
    coalesce(sum(amount) FILTER (days_late <= horizon_days), 0)::DOUBLE AS revenue_caught,
    count(*) FILTER (days_late > horizon_days) AS orders_missed,
    coalesce(sum(amount) FILTER (days_late > horizon_days), 0)::DOUBLE AS revenue_missed
FROM late GROUP BY horizon_days
