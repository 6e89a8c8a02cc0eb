WITH lines AS $lines, judged AS (
    SELECT 'order_items' AS source_table, order_id, lineitem_id, item_price AS price, item_quantity AS quantity,
        if(creation_ts IS NULL, 'unreadable_time', NULL) AS own_defect
    FROM $timed_items
    UNION ALL
    SELECT 'order_item_options', order_id, lineitem_id, option_price, option_quantity,
        CASE WHEN NOT EXISTS (FROM lines l WHERE l.order_id = o.order_id) THEN 'no_order'
             WHEN NOT EXISTS (FROM lines l WHERE l.order_id = o.order_id AND l.lineitem_id = o.lineitem_id)
             THEN 'unknown_line' END
    FROM order_item_options o
)
SELECT * EXCLUDE (own_defect),
    CASE WHEN order_id IS NULL THEN 'null_order_id'
         WHEN lineitem_id IS NULL THEN 'null_lineitem_id'
         WHEN own_defect IS NOT NULL THEN own_defect
         WHEN price IS NULL OR quantity IS NULL THEN 'null_amount' END AS reason,
    reason IN ('null_order_id', 'null_lineitem_id', 'no_order') AS dropped
FROM judged WHERE reason IS NOT NULL
