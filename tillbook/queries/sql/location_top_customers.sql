WITH dates AS $today, best AS (
    SELECT restaurant_id,
        (row_number() OVER (PARTITION BY restaurant_id ORDER BY sum(net) DESC, user_id))::INT AS customer_rank,
        user_id, sum(net)::DOUBLE AS revenue, count(*) AS orders, max(order_date) AS last_order_date
    FROM $customer_orders WHERE restaurant_id IS NOT NULL GROUP BY restaurant_id, user_id
)
SELECT best.*, segment FROM best JOIN $rfm USING (user_id) WHERE customer_rank <= 10
