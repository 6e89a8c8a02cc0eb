WITH homes AS (SELECT *, count(*) OVER (PARTITION BY home) AS home_customers FROM $homes)
SELECT home AS home_restaurant_id, restaurant_id AS visited_restaurant_id, count(DISTINCT user_id) AS customers,
    count(*) AS orders, sum(net)::DOUBLE AS revenue, customers / home_customers AS customer_share
FROM $customer_orders JOIN homes USING (user_id)
WHERE restaurant_id IS NOT NULL GROUP BY home, restaurant_id, home_customers
