SELECT order_id, lineitem_id, count(*) AS row_count, count(DISTINCT (item_price, item_quantity)) AS versions,
    sum(coalesce(item_revenue, 0))::DOUBLE AS counted_revenue,
    (sum(coalesce(item_revenue, 0)) - max(coalesce(item_revenue, 0)))::DOUBLE AS excess_revenue
FROM $lines GROUP BY order_id, lineitem_id HAVING count(*) > 1
