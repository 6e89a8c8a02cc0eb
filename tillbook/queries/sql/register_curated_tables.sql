WITH dates AS (SELECT unnest([DATE '2026-03-12', DATE '2026-03-13']) AS as_of_date)
SELECT 'fact_order_revenue' AS dataset, as_of_date, count(*) AS row_count, 11 AS column_count
FROM $orders, dates GROUP BY as_of_date
UNION ALL SELECT 'customer_daily_snapshot', as_of_date, count(*), 14 FROM $snapshots GROUP BY as_of_date
UNION ALL SELECT 'customer_rfm_daily', as_of_date, count(*), 10 FROM $snapshots GROUP BY as_of_date
UNION ALL SELECT 'location_daily_perf', as_of_date, count(*), 7 FROM $locations GROUP BY as_of_date
