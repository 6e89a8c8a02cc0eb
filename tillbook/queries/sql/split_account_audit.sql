WITH dates AS $today, ranked AS (
    SELECT *, lower(trim(user_id, ' ')) AS account, ltv_to_date::DECIMAL(24, 2) AS amount,
        row_number() OVER (PARTITION BY account ORDER BY orders_to_date DESC, user_id) = 1 AS is_main
    FROM $rfm
)
SELECT account, count(*) AS spellings, min(user_id) FILTER (is_main) AS main_user_id,
    sum(orders_to_date)::BIGINT AS orders, sum(amount)::DOUBLE AS ltv,
    (sum(amount) FILTER (NOT is_main))::DOUBLE AS ltv_elsewhere,
    if(bool_and(segment = 'Churn_Risk'), 0, count(*) FILTER (segment = 'Churn_Risk')) AS false_churn_risks
FROM ranked GROUP BY account HAVING count(*) > 1
