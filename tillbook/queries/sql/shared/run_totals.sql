-- Rows and money of the raw and the curated tables.
SELECT 'order_items' AS dataset, count(*) AS row_count, sum(item_revenue)::DOUBLE AS amount FROM $timed_items
UNION ALL
SELECT 'order_item_options', count(*), sum(option_price::DECIMAL(24, 2) * option_quantity)::DOUBLE
FROM order_item_options
UNION ALL SELECT 'date_dim', count(*), NULL FROM date_dim
UNION ALL SELECT * FROM $curated_totals
