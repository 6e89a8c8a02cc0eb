WITH orders AS $orders, quartiles AS (
    SELECT restaurant_id, list_sort(list(net))[(count(*) + 3) // 4] AS low,
        list_sort(list(net))[(3 * count(*) + 3) // 4] AS high
    FROM orders GROUP BY restaurant_id
)
SELECT order_id, o.restaurant_id, net::DOUBLE AS net_order_revenue, low::DOUBLE AS lower_quartile,
    high::DOUBLE AS upper_quartile, if(net > high, 'high', 'low') AS side
FROM orders o JOIN quartiles q ON o.restaurant_id IS NOT DISTINCT FROM q.restaurant_id
WHERE net NOT BETWEEN low - 3 * (high - low) AND high + 3 * (high - low)
