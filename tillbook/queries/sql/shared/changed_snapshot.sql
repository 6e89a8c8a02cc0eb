-- The snapshot of the day in the enclosing statement's table "extract", over the source on that day.
WITH dates(as_of_date) AS (FROM "extract"), order_items AS $changed_items, order_item_options AS $changed_options
SELECT * FROM $snapshots
