WITH dates AS (SELECT DATE '2025-12-13' AS as_of_date), since AS (
    SELECT user_id, sum(net) AS net FROM $customer_orders WHERE order_date > DATE '2025-12-13' GROUP BY user_id
)
SELECT segment, count(*) AS customers, count(net) AS returned, returned / customers AS return_rate,
    coalesce(sum(net), 0)::DOUBLE AS revenue, revenue / customers AS revenue_per_customer
FROM $rfm LEFT JOIN since USING (user_id)
WHERE user_id IS NOT NULL GROUP BY segment
