SELECT source_table,
    CASE WHEN r.order_id IS NULL OR lineitem_id IS NULL THEN 'missing_key'
         WHEN o.order_id IS NULL THEN 'no_order'
         WHEN order_date IS NULL THEN 'undated'
         WHEN order_date > DATE '2026-03-13' THEN 'after_as_of'
         ELSE 'reported' END AS fate,
    count(*) AS row_count, coalesce(sum(r.amount), 0)::DOUBLE AS amount
FROM (
    SELECT 'order_items' AS source_table, order_id, lineitem_id, item_revenue AS amount FROM $timed_items
    UNION ALL
    SELECT 'order_item_options', order_id, lineitem_id, option_price::DECIMAL(24, 2) * option_quantity
    FROM order_item_options
) r LEFT JOIN $orders o ON o.order_id = r.order_id
GROUP BY source_table, fate
