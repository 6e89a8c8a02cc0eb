WITH holidays AS (
    SELECT date_key AS holiday_date, holiday_name, (
        SELECT coalesce(list(b.date_key), []) FROM date_dim b
        WHERE h.date_key - b.date_key IN (7, 14, 21, 28) AND b.is_holiday IS NOT true
    ) AS baseline
    FROM date_dim h WHERE is_holiday AND date_key <= DATE '2026-03-13'
)
SELECT holiday_date, restaurant_id, holiday_name, count(*) FILTER (order_date = holiday_date) AS orders,
    coalesce(sum(net) FILTER (order_date = holiday_date), 0)::DOUBLE AS revenue,
    len(baseline)::INT AS baseline_days,
    coalesce(sum(net) FILTER (order_date < holiday_date), 0)::DOUBLE / nullif(baseline_days, 0)
        AS baseline_revenue,
    if(baseline_revenue > 0, revenue / baseline_revenue, NULL) AS lift
FROM holidays JOIN $orders ON order_date = holiday_date OR list_contains(baseline, order_date)
GROUP BY holiday_date, restaurant_id, holiday_name, baseline
