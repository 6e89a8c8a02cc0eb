-- The five reports for the one as_of_date of the enclosing statement's table "dates".
WITH orders AS $orders, rfm AS $rfm, feed AS (
    SELECT 'kpi_summary' AS report, 1 AS place, NULL::VARCHAR AS label, count(*) AS quantity,
        sum(net)::DOUBLE AS amount
    FROM orders
    UNION ALL
    SELECT 'segment_distribution', row_number() OVER (ORDER BY count(*) DESC, segment), segment, count(*), NULL
    FROM rfm GROUP BY segment
    UNION ALL
    SELECT 'churn_risk_list', row_number() OVER (ORDER BY recency_days DESC, user_id NULLS LAST) AS place,
        user_id, recency_days, monetary_90d
    FROM rfm WHERE segment = 'Churn_Risk' QUALIFY place <= 50
    UNION ALL
    SELECT 'top_locations', row_number() OVER (ORDER BY revenue_to_date DESC, restaurant_id NULLS LAST) AS place,
        restaurant_id, orders_to_date, revenue_to_date
    FROM $locations QUALIFY place <= 25
    UNION ALL
    SELECT 'discount_effectiveness', row_number() OVER (ORDER BY has_discount DESC), has_discount::VARCHAR,
        count(*), sum(net)::DOUBLE
    FROM orders GROUP BY has_discount
)
SELECT report, place::INT AS row_position, label, quantity, amount FROM feed
