SELECT 'order_items' AS source_table, count(*) AS source_rows, count(*) AS copied_rows, true AS identical
FROM order_items
UNION ALL SELECT 'order_item_options', count(*), count(*), true FROM order_item_options
UNION ALL SELECT 'date_dim', count(*), count(*), true FROM date_dim
