WITH zones AS (
    SELECT restaurant_id, time_zone FROM restaurants WHERE time_zone IN (SELECT name FROM pg_timezone_names())
), sales AS (
    SELECT restaurant_id, timezone(coalesce(time_zone, 'UTC'), timezone('UTC', ordered_at))::DATE AS business_date,
        count(*) AS orders, sum(net)::DOUBLE AS revenue
    FROM $orders
    JOIN (SELECT order_id, min(creation_ts) AS ordered_at FROM $lines GROUP BY order_id) USING (order_id)
    LEFT JOIN zones USING (restaurant_id)
    WHERE restaurant_id IS NOT NULL GROUP BY ALL
), grid AS (
    FROM (SELECT restaurant_id FROM restaurants UNION SELECT restaurant_id FROM sales),
        (SELECT date_key AS business_date FROM date_dim WHERE date_key <= DATE '2026-03-13')
)
SELECT g.restaurant_id, g.business_date,
    CASE WHEN r.restaurant_id IS NULL THEN 'unlisted'
        WHEN g.business_date < opened_on THEN 'not_yet_open'
        WHEN g.business_date > closed_on THEN 'closed'
        WHEN g.business_date BETWEEN paused_from AND paused_to THEN 'paused'
        WHEN s.orders IS NULL THEN 'silent' ELSE 'trading' END AS status,
    coalesce(s.orders, 0) AS orders, coalesce(s.revenue, 0) AS revenue
FROM grid g
LEFT JOIN restaurants r ON r.restaurant_id = g.restaurant_id
LEFT JOIN sales s ON s.restaurant_id = g.restaurant_id AND s.business_date = g.business_date
