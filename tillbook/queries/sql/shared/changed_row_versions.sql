WITH order_items AS $changed_items, order_item_options AS $changed_options
SELECT (FROM "extract"), * FROM $row_versions
