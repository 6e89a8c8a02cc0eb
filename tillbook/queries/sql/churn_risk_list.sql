WITH dates AS $today
SELECT user_id, recency_days, frequency_90d, monetary_90d
FROM $rfm WHERE segment = 'Churn_Risk'
ORDER BY recency_days DESC, user_id NULLS LAST LIMIT 50
