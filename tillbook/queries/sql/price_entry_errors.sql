WITH priced AS (
    SELECT * FROM $lines WHERE item_price > 0
), usual AS (
    SELECT item, item_price AS usual_price FROM priced GROUP BY item, item_price
    QUALIFY row_number() OVER (PARTITION BY item ORDER BY count(*) DESC, item_price) = 1
)
SELECT order_id, lineitem_id, restaurant_id, item, item_price, item_quantity, usual_price,
    ((item_price - usual_price)::DECIMAL(24, 2) * item_quantity)::DOUBLE AS excess_revenue
FROM priced JOIN usual USING (item)
WHERE greatest(item_price, usual_price) >= 5 * least(item_price, usual_price)
