WITH days AS (
    SELECT user_id, order_date, sum(net) AS net,
        order_date - lag(order_date) OVER (PARTITION BY user_id ORDER BY order_date) AS gap
    FROM $customer_orders GROUP BY user_id, order_date
)
SELECT user_id, count(*) AS order_days, avg(gap) AS mean_gap_days, max(gap)::INT AS longest_gap_days,
    (DATE '2026-03-13' - max(order_date))::INT AS days_since_last_order,
    days_since_last_order > 2 * mean_gap_days AS overdue,
    coalesce(sum(net) FILTER (order_date >= '2026-02-11'), 0)::DOUBLE AS spend_last_30d,
    coalesce(sum(net) FILTER (order_date BETWEEN '2026-01-11' AND '2026-02-10'), 0)::DOUBLE AS spend_prior_30d,
    if(spend_prior_30d > 0, spend_last_30d / spend_prior_30d, NULL) AS spend_ratio
FROM days GROUP BY user_id
