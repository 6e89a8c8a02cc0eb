-- Rows and money of the four curated tables, for the one date in the enclosing statement's table "dates".
SELECT 'fact_order_revenue' AS dataset, count(*) AS row_count, sum(net)::DOUBLE AS amount FROM $orders
UNION ALL SELECT 'customer_daily_snapshot', count(*), sum(ltv_to_date::DECIMAL(38, 2))::DOUBLE FROM $snapshots
UNION ALL SELECT 'customer_rfm_daily', count(*), sum(spend_last_90d::DECIMAL(38, 2))::DOUBLE FROM $snapshots
UNION ALL SELECT 'location_daily_perf', count(*), sum(revenue_to_date::DECIMAL(38, 2))::DOUBLE FROM $locations
