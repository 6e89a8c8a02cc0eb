WITH dates AS $today
SELECT home AS restaurant_id, count(*) AS customers, count(*) FILTER (segment = 'VIP') AS vip,
    count(*) FILTER (segment = 'Churn_Risk') AS churn_risk,
    count(*) FILTER (segment = 'New_or_Returning') AS new_or_returning,
    count(*) FILTER (segment = 'Regular') AS regular, sum(ltv_to_date::DECIMAL(38, 2))::DOUBLE AS ltv,
    coalesce(sum(ltv_to_date::DECIMAL(38, 2)) FILTER (segment = 'Churn_Risk'), 0)::DOUBLE AS ltv_at_risk
FROM $homes JOIN $rfm USING (user_id) GROUP BY home
