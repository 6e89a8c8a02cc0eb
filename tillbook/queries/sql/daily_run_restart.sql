SELECT DATE '2026-03-13' AS run_date, * FROM (WITH dates AS $today FROM $run_totals)
UNION ALL
SELECT DATE '2026-03-14', * FROM (
    WITH "extract" AS (SELECT DATE '2026-03-14' AS as_of_date), dates AS (FROM "extract"),
        order_items AS $changed_items, order_item_options AS $changed_options
    FROM $run_totals
)
