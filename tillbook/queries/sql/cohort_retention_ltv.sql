WITH orders AS (
    SELECT *, date_trunc('month', min(order_date) OVER (PARTITION BY user_id))::DATE AS cohort_month
    FROM $customer_orders
), sizes AS (
    SELECT cohort_month, count(DISTINCT user_id) AS cohort_size FROM orders GROUP BY ALL
), cells AS (
    SELECT cohort_month, date_diff('month', cohort_month, order_date)::INT AS months_since,
        count(DISTINCT user_id) AS active_customers, sum(net) AS net
    FROM orders GROUP BY ALL
)
SELECT cohort_month, months_since, cohort_size, active_customers, active_customers / cohort_size AS retention,
    net::DOUBLE AS revenue,
    (sum(net) OVER (PARTITION BY cohort_month ORDER BY months_since))::DOUBLE / cohort_size AS ltv_per_customer
FROM cells JOIN sizes USING (cohort_month)
