SELECT DATE '2026-03-13' AS as_of_date, * FROM (WITH dates AS $today FROM $dashboard)
UNION ALL
SELECT DATE '2026-03-20', * FROM (
    WITH "extract" AS (SELECT DATE '2026-03-20' AS as_of_date), dates AS (FROM "extract"),
        order_items AS $changed_items, order_item_options AS $changed_options
    FROM $dashboard
)
UNION ALL SELECT DATE '2026-03-16', 'kpi_summary', 1, NULL, 0, NULL
