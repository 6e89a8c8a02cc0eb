-- Restaurant performance for each as_of_date of the enclosing statement's table "dates".
SELECT restaurant_id,
    sum(net)::DOUBLE AS revenue_to_date,
    count(*) AS orders_to_date,
    revenue_to_date / orders_to_date AS aov_to_date,
    avg(order_loyalty_flag) AS loyalty_order_share,
    count(*) FILTER (has_discount = 1) AS discounted_orders_to_date,
    as_of_date
FROM $orders JOIN dates ON order_date <= as_of_date
GROUP BY restaurant_id, as_of_date
