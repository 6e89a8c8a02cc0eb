WITH dates AS $today, cells AS (
    SELECT segment, item_category, count(DISTINCT o.user_id) AS customers, coalesce(sum(item_revenue), 0) AS amount
    FROM $lines l JOIN $customer_orders o USING (order_id) JOIN $rfm r ON r.user_id = o.user_id
    GROUP BY ALL
), totals AS (
    SELECT *, amount::DOUBLE AS item_revenue,
        (sum(amount) OVER (PARTITION BY segment))::DOUBLE AS of_segment,
        (sum(amount) OVER (PARTITION BY item_category))::DOUBLE AS of_section,
        (sum(amount) OVER ())::DOUBLE AS of_all
    FROM cells
)
SELECT segment, item_category, customers, item_revenue,
    CASE WHEN of_segment > 0 THEN item_revenue / of_segment END AS revenue_share,
    CASE WHEN of_section > 0 AND of_all > 0 THEN revenue_share / (of_section / of_all) END AS affinity
FROM totals
