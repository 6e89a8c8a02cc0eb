-- Each customer's home restaurant.
SELECT user_id, restaurant_id AS home
FROM $customer_orders
WHERE restaurant_id IS NOT NULL
GROUP BY user_id, restaurant_id
QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY count(*) DESC, restaurant_id) = 1
