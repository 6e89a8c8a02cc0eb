WITH sold AS (
    SELECT order_id, lineitem_id, min(item) AS item, count(*) OVER (PARTITION BY min(item)) AS item_lines
    FROM $lines GROUP BY order_id, lineitem_id
), extras AS (
    SELECT *, nullif(lower(trim(option_name, ' ')), '') AS extra FROM $options WHERE (option_price < 0) IS NOT TRUE
)
SELECT item, extra, count(DISTINCT (order_id, lineitem_id)) AS line_count,
    coalesce(sum(option_revenue), 0)::DOUBLE AS revenue, item_lines, line_count / item_lines AS attach_rate
FROM sold JOIN extras USING (order_id, lineitem_id)
WHERE item IS NOT NULL AND extra IS NOT NULL GROUP BY item, extra, item_lines
