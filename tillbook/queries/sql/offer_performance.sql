WITH uses AS (
    SELECT order_id, nullif(lower(trim(option_name, ' ')), '') AS offer,
        -coalesce(sum(option_revenue), 0) AS taken_off
    FROM $options WHERE option_price < 0 GROUP BY ALL
)
SELECT offer, count(*) AS orders, count(DISTINCT user_id) AS customers,
    count(*) FILTER (discount > taken_off) AS stacked_orders, count(*) FILTER (net <= 0) AS free_orders,
    sum(taken_off)::DOUBLE AS discount_amount, sum(net)::DOUBLE AS net_revenue, net_revenue / count(*) AS aov
FROM uses JOIN $orders USING (order_id)
GROUP BY offer
