-- The published orders of the changed source; the two names hide the full copy.
WITH order_items AS $changed_items, order_item_options AS $changed_options
SELECT * FROM $order_table
