WITH dates AS $today
SELECT loyalty_flag, count(*) AS customers, sum(orders_to_date)::BIGINT AS orders,
    sum(ltv_to_date::DECIMAL(38, 2))::DOUBLE AS revenue, revenue / customers AS mean_ltv,
    median(ltv_to_date) AS median_ltv, revenue / orders AS aov,
    avg((orders_to_date >= 2)::INT) AS repeat_share, avg((orders_last_90d > 0)::INT) AS active_share
FROM $snapshots WHERE user_id IS NOT NULL GROUP BY loyalty_flag
