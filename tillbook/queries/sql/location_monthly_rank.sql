WITH months AS (
    SELECT restaurant_id, date_trunc('month', order_date)::DATE AS month_start, count(*) AS orders,
        sum(net) AS net
    FROM $due_orders WHERE restaurant_id IS NOT NULL GROUP BY ALL
), ranked AS (
    SELECT *, (rank() OVER (PARTITION BY month_start ORDER BY net DESC))::INT AS place,
        sum(net) OVER (PARTITION BY month_start) AS total
    FROM months
)
SELECT m.restaurant_id, m.month_start, m.orders, m.net::DOUBLE AS revenue, m.place AS revenue_rank,
    m.net::DOUBLE / nullif(m.total, 0)::DOUBLE AS revenue_share, p.place AS previous_rank,
    (m.net - p.net)::DOUBLE AS revenue_change
FROM ranked m
LEFT JOIN ranked p ON p.restaurant_id = m.restaurant_id AND p.month_start = m.month_start - INTERVAL 1 MONTH
