WITH dates AS $today
SELECT r_score, f_score, m_score, segment, count(*) AS customers, avg(recency_days) AS mean_recency_days,
    sum(frequency_90d)::BIGINT AS orders_90d, sum(monetary_90d::DECIMAL(38, 2))::DOUBLE AS spend_90d,
    sum(ltv_to_date::DECIMAL(38, 2))::DOUBLE AS ltv, avg(loyalty_flag) AS loyalty_share
FROM $rfm GROUP BY ALL
