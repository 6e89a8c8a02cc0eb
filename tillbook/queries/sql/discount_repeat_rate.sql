WITH followed AS (
    SELECT *, min(order_date) OVER next_30_days - order_date AS wait,
        coalesce(sum(net) OVER next_30_days, 0) AS spend
    FROM $customer_orders
    WINDOW next_30_days AS (
        PARTITION BY user_id ORDER BY order_date
        RANGE BETWEEN INTERVAL 1 DAY FOLLOWING AND INTERVAL 30 DAYS FOLLOWING
    )
)
SELECT date_trunc('month', order_date)::DATE AS month_start, has_discount, count(*) AS orders,
    count(wait) AS followed_orders, followed_orders / orders AS repeat_rate, avg(wait) AS mean_days_to_next,
    sum(spend)::DOUBLE / orders AS mean_follow_up_spend
FROM followed WHERE order_date <= DATE '2026-02-11' GROUP BY month_start, has_discount
