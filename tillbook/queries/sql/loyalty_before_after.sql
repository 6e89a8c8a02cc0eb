WITH orders AS $customer_orders, joiners AS (
    SELECT user_id, min(order_date) FILTER (order_loyalty_flag = 1) AS joined
    FROM orders GROUP BY user_id HAVING min(order_date) < joined AND joined <= DATE '2025-12-13'
)
SELECT date_trunc('month', joined)::DATE AS join_month, count(DISTINCT user_id) AS customers,
    count(*) FILTER (joined - order_date BETWEEN 1 AND 90) AS orders_before,
    coalesce(sum(net) FILTER (joined - order_date BETWEEN 1 AND 90), 0)::DOUBLE AS spend_before,
    count(*) FILTER (order_date - joined BETWEEN 1 AND 90) AS orders_after,
    coalesce(sum(net) FILTER (order_date - joined BETWEEN 1 AND 90), 0)::DOUBLE AS spend_after
FROM orders JOIN joiners USING (user_id) GROUP BY join_month
