WITH "extract" AS (SELECT DATE '2026-03-20'), last_sent AS (
    SELECT order_id, max(extract_date) AS day
    FROM (FROM order_items_delta UNION ALL BY NAME FROM order_item_options_delta)
    WHERE extract_date <= DATE '2026-03-20' GROUP BY order_id
)
SELECT o.*, coalesce(day, DATE '2026-03-13') AS changed_on
FROM $changed_orders o LEFT JOIN last_sent USING (order_id)
