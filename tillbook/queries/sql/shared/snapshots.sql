-- The customer snapshot for each as_of_date of the enclosing statement's table "dates".
SELECT user_id,
    sum(net)::DOUBLE AS ltv_to_date,
    count(*) AS orders_to_date,
    max(order_date) AS last_order_date,
    count(*) FILTER (order_loyalty_flag = 1) AS loyal_orders_to_date,
    (as_of_date - max(order_date))::INT AS days_since_last_order,
    coalesce(sum(net) FILTER (age <= 30), 0)::DOUBLE AS spend_last_30d,
    count(*) FILTER (age <= 30) AS orders_last_30d,
    coalesce(sum(net) FILTER (age <= 60), 0)::DOUBLE AS spend_last_60d,
    count(*) FILTER (age <= 60) AS orders_last_60d,
    coalesce(sum(net) FILTER (age <= 90), 0)::DOUBLE AS spend_last_90d,
    count(*) FILTER (age <= 90) AS orders_last_90d,
    (loyal_orders_to_date > 0)::INT AS loyalty_flag,
    as_of_date
FROM (
    SELECT *, CASE WHEN user_id IS NOT NULL THEN as_of_date - order_date END AS age
    FROM $orders JOIN dates ON order_date <= as_of_date
)
GROUP BY user_id, as_of_date
