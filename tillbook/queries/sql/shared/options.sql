-- The option rows that have both ids.
SELECT *, CAST(option_price AS DECIMAL(24, 2)) * option_quantity AS option_revenue
FROM order_item_options
WHERE order_id IS NOT NULL AND lineitem_id IS NOT NULL
