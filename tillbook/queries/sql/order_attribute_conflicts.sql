SELECT order_id, count(DISTINCT user_id) AS user_values, count(DISTINCT restaurant_id) AS restaurant_values,
    count(DISTINCT order_date) AS date_values, count(DISTINCT is_loyalty) AS loyalty_values,
    count(*) AS row_count, coalesce(sum(item_revenue), 0)::DOUBLE AS item_revenue
FROM $lines GROUP BY order_id
HAVING greatest(user_values, restaurant_values, date_values, loyalty_values) > 1
