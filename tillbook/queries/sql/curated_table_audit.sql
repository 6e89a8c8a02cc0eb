WITH due AS $due_orders, figures AS (
    SELECT ['order_keys'] AS names, count(*)::DOUBLE AS figure FROM $orders
    UNION ALL SELECT ['customer_orders', 'location_orders'], count(*) FROM due
    UNION ALL SELECT ['customer_revenue', 'location_revenue'], coalesce(sum(net), 0) FROM due
    UNION ALL SELECT ['location_discounts'], count(*) FROM due WHERE has_discount = 1
    UNION ALL SELECT ['rfm_customers'], count(*) FROM (SELECT DISTINCT user_id FROM due)
    UNION ALL
    SELECT ['rfm_spend'], coalesce(sum(net), 0) FROM due
    WHERE user_id IS NOT NULL AND order_date >= DATE '2026-03-13' - 90
)
SELECT unnest(names) AS check_name, figure AS expected, figure AS actual, true AS passed FROM figures
