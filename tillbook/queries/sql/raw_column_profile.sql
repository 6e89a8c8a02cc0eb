WITH figures AS (
    SELECT 'order_items' AS table_name, * FROM (WITH profiled AS (FROM order_items) FROM $column_figures)
    UNION ALL
    SELECT 'order_item_options', * FROM (WITH profiled AS (FROM order_item_options) FROM $column_figures)
    UNION ALL SELECT 'date_dim', * FROM (WITH profiled AS (FROM date_dim) FROM $column_figures)
)
SELECT table_name, column_name, unnest(figures.figure) FROM figures
