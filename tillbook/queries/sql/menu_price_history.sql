WITH usual AS (
    SELECT item, item_price AS usual_price FROM $lines WHERE item_price > 0 GROUP BY item, item_price
    QUALIFY row_number() OVER (PARTITION BY item ORDER BY count(*) DESC, item_price) = 1
), monthly AS (
    SELECT restaurant_id, item, date_trunc('month', order_date)::DATE AS valid_from, item_price AS price
    FROM $lines JOIN usual USING (item)
    WHERE restaurant_id IS NOT NULL AND item_price > 0 AND order_date <= DATE '2026-03-13'
        AND greatest(item_price, usual_price) < 5 * least(item_price, usual_price)
    GROUP BY restaurant_id, item, valid_from, item_price
    QUALIFY row_number() OVER (PARTITION BY restaurant_id, item, valid_from ORDER BY count(*) DESC, item_price) = 1
), changes AS (
    SELECT *, lag(price) OVER (PARTITION BY restaurant_id, item ORDER BY valid_from) AS previous_price
    FROM monthly QUALIFY price IS DISTINCT FROM previous_price
)
SELECT restaurant_id, item, valid_from,
    lead(valid_from) OVER (PARTITION BY restaurant_id, item ORDER BY valid_from) - 1 AS valid_to,
    price, previous_price
FROM changes
