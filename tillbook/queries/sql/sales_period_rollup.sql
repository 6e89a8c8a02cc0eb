WITH periods AS (
    SELECT *, date_trunc(grain, order_date)::DATE AS period_start
    FROM $due_orders, unnest(['day', 'week', 'month', 'year']) t(grain)
)
SELECT grain, period_start, grouping(restaurant_id) = 1 AS whole_chain, restaurant_id, count(*) AS orders,
    count(DISTINCT user_id) AS customers, sum(gross)::DOUBLE AS gross_item_revenue,
    sum(extras)::DOUBLE AS option_revenue, sum(net)::DOUBLE AS net_revenue, net_revenue / orders AS aov
FROM periods GROUP BY grain, period_start, ROLLUP (restaurant_id)
