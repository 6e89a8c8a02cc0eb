WITH "extract" AS (SELECT DATE '2026-03-20')
SELECT 'order_items' AS source_table, order_id, lineitem_id, item_price AS price, item_quantity AS quantity,
    version_date
FROM $changed_items
UNION ALL
SELECT 'order_item_options', order_id, lineitem_id, option_price, option_quantity, version_date
FROM $changed_options
