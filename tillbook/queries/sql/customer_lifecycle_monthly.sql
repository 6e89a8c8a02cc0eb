WITH active AS (
    SELECT DISTINCT user_id, date_trunc('month', order_date)::DATE AS month_start,
        date_trunc('month', min(order_date) OVER (PARTITION BY user_id))::DATE = month_start AS is_first
    FROM $customer_orders
), expected AS (
    SELECT user_id, (month_start + INTERVAL 1 MONTH)::DATE AS month_start, true AS was_active FROM active
)
SELECT month_start,
    count(*) FILTER (is_first) AS new_customers,
    count(*) FILTER (NOT is_first AND was_active) AS retained_customers,
    count(*) FILTER (NOT is_first AND was_active IS NULL) AS reactivated_customers,
    count(*) FILTER (is_first IS NULL) AS lapsed_customers,
    count(is_first) AS active_customers
FROM active FULL JOIN expected USING (user_id, month_start)
WHERE month_start <= DATE '2026-03-13' GROUP BY month_start
