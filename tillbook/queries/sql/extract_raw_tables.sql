SELECT 'dbo.' || name AS source_table, row_count, 'raw/' || name || '/extract_date=2026-03-13/' AS target_path,
    '2026-03-13' AS extract_date
FROM (
    SELECT 'order_items' AS name, count(*) AS row_count FROM order_items
    UNION ALL SELECT 'order_item_options', count(*) FROM order_item_options
    UNION ALL SELECT 'date_dim', count(*) FROM date_dim
)
