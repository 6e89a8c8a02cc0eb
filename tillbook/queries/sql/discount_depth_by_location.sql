SELECT restaurant_id,
    CASE WHEN has_discount = 0 THEN 'none' WHEN gross <= 0 THEN 'no_base'
         WHEN discount * 10 < gross THEN 'under_10' WHEN discount * 4 < gross THEN 'under_25'
         WHEN discount * 2 < gross THEN 'under_50' ELSE '50_or_more' END AS depth_band,
    count(*) AS orders, sum(gross)::DOUBLE AS gross_item_revenue, sum(discount)::DOUBLE AS discount_amount,
    sum(net)::DOUBLE AS net_revenue, net_revenue / orders AS aov
FROM $orders GROUP BY restaurant_id, depth_band
