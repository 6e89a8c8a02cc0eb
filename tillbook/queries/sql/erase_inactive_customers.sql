WITH erased AS (
    WITH "extract" AS (SELECT DATE '2026-03-20')
    SELECT user_id FROM $changed_snapshot WHERE days_since_last_order > 365
)
(WITH dates AS $today FROM $after_erasure)
UNION ALL (
    WITH "extract" AS (SELECT DATE '2026-03-20' AS as_of_date), dates AS (FROM "extract"),
        order_items AS $changed_items, order_item_options AS $changed_options
    FROM $after_erasure
)
