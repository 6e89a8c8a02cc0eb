-- The item rows that have both ids.
SELECT *, nullif(lower(trim(item_name, ' ')), '') AS item
FROM $timed_items
WHERE order_id IS NOT NULL AND lineitem_id IS NOT NULL
