WITH dates AS $month_ends
SELECT if(o.user_id IS NULL, 'Guest', coalesce(segment, 'Unscored')) AS prior_segment, has_discount,
    count(*) AS orders, count(DISTINCT o.user_id) AS customers, sum(net)::DOUBLE AS revenue,
    revenue / orders AS aov
FROM $due_orders o ASOF LEFT JOIN $rfm r ON o.user_id = r.user_id AND o.order_date > r.as_of_date
GROUP BY prior_segment, has_discount
