WITH customers AS (
    SELECT arg_min(has_discount, (order_date, -has_discount)) AS first_day_discount,
        list_sort(list(DISTINCT order_date)) AS days,
        (coalesce(days[2], DATE '2026-03-13') - days[1])::INT AS duration_days
    FROM $customer_orders GROUP BY user_id
), steps AS (
    SELECT first_day_discount, duration_days,
        (sum(count(*)) OVER (PARTITION BY first_day_discount ORDER BY duration_days DESC))::BIGINT AS at_risk,
        count(days[2]) AS returned, count(*) - returned AS censored
    FROM customers GROUP BY first_day_discount, duration_days
)
SELECT *, product(1 - returned / at_risk) OVER (PARTITION BY first_day_discount ORDER BY duration_days) AS survival
FROM steps
