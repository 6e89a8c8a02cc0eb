WITH dates AS $today, theirs AS (
    SELECT * FROM $customer_orders WHERE user_id IN (SELECT user_id FROM $rfm WHERE segment = 'Churn_Risk')
), profiles AS (
    SELECT user_id, (DATE '2026-03-13' - max(order_date))::INT AS recency_days, count(*) AS orders,
        sum(net)::DOUBLE AS ltv, avg(has_discount) AS discount_share
    FROM theirs GROUP BY user_id HAVING count(*) >= 2
), home AS (
    SELECT user_id, restaurant_id AS home_restaurant_id FROM theirs WHERE restaurant_id IS NOT NULL
    GROUP BY user_id, restaurant_id
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY count(*) DESC, restaurant_id) = 1
), favourite AS (
    SELECT o.user_id, item AS favourite_item FROM theirs o JOIN $lines USING (order_id) WHERE item IS NOT NULL
    GROUP BY o.user_id, item
    QUALIFY row_number() OVER (PARTITION BY o.user_id ORDER BY count(*) DESC, item) = 1
)
SELECT * FROM profiles LEFT JOIN home USING (user_id) LEFT JOIN favourite USING (user_id)
