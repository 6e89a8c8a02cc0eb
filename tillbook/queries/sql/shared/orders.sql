-- One row per order, with decimal money.
SELECT l.*,
    coalesce(o.extras, 0) AS extras,
    coalesce(o.has_discount, 0) AS has_discount,
    gross + coalesce(o.extras, 0) AS net,
    coalesce(o.discount, 0) AS discount
FROM (
    SELECT order_id, min(user_id) AS user_id, min(restaurant_id) AS restaurant_id, min(order_date) AS order_date,
        max(is_loyalty::INT) AS order_loyalty_flag, coalesce(sum(item_revenue), 0) AS gross,
        count(DISTINCT lineitem_id) AS lineitems_count
    FROM $lines GROUP BY order_id
) l
LEFT JOIN (
    SELECT order_id, sum(option_revenue) AS extras, max((option_price < 0)::INT) AS has_discount,
        -sum(option_revenue) FILTER (option_price < 0) AS discount
    FROM $options GROUP BY order_id
) o USING (order_id)
