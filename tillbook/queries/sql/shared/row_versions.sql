-- Each distinct row of the two order tables, with all its source columns in "content".
SELECT 'order_items' AS source_table, order_id, lineitem_id, item_price AS price, item_quantity AS quantity,
    [user_id, restaurant_id, creation_time_utc, is_loyalty::VARCHAR, loyalty_card, item_category, item_name, item_note]
        AS content,
    count(*) AS copies
FROM order_items GROUP BY ALL
UNION ALL
SELECT 'order_item_options', order_id, lineitem_id, option_price, option_quantity, [option_name], count(*)
FROM order_item_options GROUP BY ALL
