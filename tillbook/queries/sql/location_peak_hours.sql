SELECT restaurant_id, isodow(ordered_at)::INT AS weekday, hour(ordered_at)::INT AS hour, count(*) AS orders,
    sum(gross)::DOUBLE AS gross_item_revenue,
    count(*) / sum(count(*)) OVER (PARTITION BY restaurant_id) AS order_share,
    (rank() OVER (PARTITION BY restaurant_id ORDER BY count(*) DESC))::INT AS busy_rank
FROM $due_orders
JOIN (SELECT order_id, min(creation_ts) AS ordered_at FROM $lines GROUP BY order_id) USING (order_id)
GROUP BY restaurant_id, weekday, hour
