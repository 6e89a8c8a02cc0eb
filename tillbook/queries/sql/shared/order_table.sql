-- The orders under their published column names.
SELECT order_id, user_id, restaurant_id, order_date, order_loyalty_flag, gross::DOUBLE AS gross_item_revenue,
    lineitems_count, extras::DOUBLE AS option_revenue, has_discount, net::DOUBLE AS net_order_revenue
FROM $orders
