WITH days AS (
    SELECT restaurant_id, date_trunc('month', order_date)::DATE AS month_start, day(order_date) AS day_of_month,
        count(*) AS orders, sum(net) AS net
    FROM $due_orders GROUP BY ALL
)
SELECT m.month_start, count(DISTINCT m.restaurant_id) AS restaurants,
    sum(m.orders)::BIGINT AS orders, sum(p.orders)::BIGINT AS prior_orders,
    sum(m.net)::DOUBLE AS revenue, sum(p.net)::DOUBLE AS prior_revenue,
    sum(m.orders - p.orders) / prior_orders AS order_growth,
    CASE WHEN prior_revenue > 0 THEN sum(m.net - p.net)::DOUBLE / prior_revenue END AS revenue_growth
FROM days m
JOIN days p ON p.restaurant_id = m.restaurant_id AND p.day_of_month = m.day_of_month
    AND p.month_start + INTERVAL 12 MONTH = m.month_start
SEMI JOIN days e ON e.restaurant_id = m.restaurant_id AND e.month_start + INTERVAL 13 MONTH = m.month_start
GROUP BY m.month_start
