(WITH dates AS $today FROM $published_totals)
UNION ALL (
    WITH "extract" AS (SELECT DATE '2026-03-17' AS as_of_date), dates AS (FROM "extract"),
        order_items AS $changed_items, order_item_options AS $changed_options
    FROM $published_totals
)
UNION ALL (
    WITH "extract" AS (SELECT DATE '2026-03-20' AS as_of_date), dates AS (FROM "extract"),
        order_items AS $changed_items, order_item_options AS $changed_options
    FROM $published_totals
)
