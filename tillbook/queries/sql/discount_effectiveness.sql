SELECT has_discount, count(*) AS orders, sum(net)::DOUBLE AS revenue, revenue / orders AS aov
FROM $orders GROUP BY ALL ORDER BY has_discount DESC
