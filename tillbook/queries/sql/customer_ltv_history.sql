SELECT order_id, user_id, order_date, row_number() OVER in_turn AS order_number,
    (sum(net) OVER in_turn)::DOUBLE AS ltv_after_order,
    (order_date - lag(order_date) OVER in_turn)::INT AS days_since_previous,
    (sum(net) OVER (PARTITION BY user_id ORDER BY order_date RANGE INTERVAL 90 DAYS PRECEDING))::DOUBLE
        AS spend_last_90d
FROM $customer_orders
WINDOW in_turn AS (PARTITION BY user_id ORDER BY order_date, order_id)
