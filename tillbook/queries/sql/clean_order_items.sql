SELECT order_id, lineitem_id, user_id, restaurant_id, is_loyalty, creation_ts, order_date,
    item_revenue::DOUBLE AS item_revenue
FROM $lines
