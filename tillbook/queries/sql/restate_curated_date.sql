(WITH dates AS (SELECT DATE '2026-03-12' AS as_of_date) FROM $locations)
UNION ALL
(
    WITH "extract" AS (SELECT DATE '2026-03-20'), dates AS $today,
        order_items AS $changed_items, order_item_options AS $changed_options
    FROM $locations
)
