-- The orders that differ between the full copy and the changed source.
SELECT coalesce(n.order_id, o.order_id) AS order_id,
    CASE WHEN o.order_id IS NULL THEN 'added' WHEN n.order_id IS NULL THEN 'removed' ELSE 'changed' END
        AS change_type,
    CASE WHEN change_type = 'changed' THEN concat_ws(',',
        if(o.gross_item_revenue <> n.gross_item_revenue, 'gross_item_revenue', NULL),
        if(o.has_discount <> n.has_discount, 'has_discount', NULL),
        if(o.lineitems_count <> n.lineitems_count, 'lineitems_count', NULL),
        if(o.net_order_revenue <> n.net_order_revenue, 'net_order_revenue', NULL),
        if(o.option_revenue <> n.option_revenue, 'option_revenue', NULL),
        if(o.order_date IS DISTINCT FROM n.order_date, 'order_date', NULL),
        if(o.order_loyalty_flag IS DISTINCT FROM n.order_loyalty_flag, 'order_loyalty_flag', NULL),
        if(o.restaurant_id IS DISTINCT FROM n.restaurant_id, 'restaurant_id', NULL),
        if(o.user_id IS DISTINCT FROM n.user_id, 'user_id', NULL)) END AS changed_columns,
    if(n.order_id IS NULL, o.order_date, n.order_date) AS order_date,
    o.net_order_revenue AS old_net,
    n.net_order_revenue AS new_net,
    round(coalesce(new_net, 0) - coalesce(old_net, 0), 2) AS net_change
FROM $order_table o FULL JOIN $changed_orders n ON o.order_id = n.order_id
WHERE changed_columns IS DISTINCT FROM ''
