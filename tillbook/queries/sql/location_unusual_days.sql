WITH sized AS (
    SELECT * FROM $due_orders JOIN (SELECT order_id, count(*) AS row_count FROM $lines GROUP BY ALL) USING (order_id)
    WHERE order_date IN (SELECT date_key FROM date_dim WHERE is_holiday IS NOT TRUE)
), days AS (
    SELECT order_date, if(whole_chain, NULL, restaurant_id) AS place, whole_chain, count(*) AS orders,
        sum(lineitems_count) AS lines, sum(row_count - lineitems_count)::BIGINT AS repeated_rows
    FROM sized, (VALUES (true), (false)) t(whole_chain)
    WHERE whole_chain OR restaurant_id IS NOT NULL GROUP BY ALL
), compared AS (
    SELECT d.*, sum(b.orders) / count(*) AS usual_orders, sum(b.repeated_rows) / sum(b.lines) AS usual_share
    FROM days d
    JOIN days b ON b.place IS NOT DISTINCT FROM d.place
        AND d.order_date - b.order_date IN (7, 14, 21, 28, 35, 42, 49, 56)
    GROUP BY ALL HAVING count(*) >= 4
)
SELECT order_date, place AS restaurant_id, whole_chain, orders, repeated_rows, usual_orders,
    2 * (sqrt(orders) - sqrt(usual_orders)) AS surprise,
    CASE WHEN 2 * (sqrt(repeated_rows) - sqrt(lines * usual_share)) > 3
            AND repeated_rows - lines * usual_share > 0.3::DOUBLE * lines THEN 'resent'
        WHEN abs(orders - usual_orders) <= 0.3 * usual_orders THEN NULL
        WHEN surprise > 3 THEN 'spike' WHEN surprise < -3 THEN 'slump' END AS alert
FROM compared
