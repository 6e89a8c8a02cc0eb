WITH placed AS (
    SELECT order_id, min(user_id) AS user_id, min(restaurant_id) AS restaurant_id, count(*) AS item_rows,
        coalesce(sum(item_revenue), 0) AS gross, min(creation_ts) AS placed_at
    FROM $lines GROUP BY order_id
), paused AS (
    SELECT *, epoch_us(placed_at) - epoch_us(lag(placed_at) OVER alike) > 600000000 AS starts_anew
    FROM placed WHERE user_id IS NOT NULL AND restaurant_id IS NOT NULL AND placed_at IS NOT NULL
    WINDOW alike AS (PARTITION BY user_id, restaurant_id, item_rows, gross ORDER BY placed_at, order_id)
), numbered AS (
    SELECT *, count(*) FILTER (starts_anew) OVER alike AS burst FROM paused
    WINDOW alike AS (PARTITION BY user_id, restaurant_id, item_rows, gross ORDER BY placed_at, order_id)
)
SELECT user_id, restaurant_id, item_rows, gross::DOUBLE AS gross_item_revenue, min(placed_at) AS first_at,
    max(placed_at) AS last_at, min(order_id) AS lowest_order_id, count(*) AS orders,
    (sum(gross) - gross)::DOUBLE AS excess_revenue
FROM numbered GROUP BY user_id, restaurant_id, item_rows, gross, burst HAVING count(*) > 1
