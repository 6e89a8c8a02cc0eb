WITH lines AS (
    SELECT order_id, lineitem_id, min(item) AS item, sum(item_quantity) AS units, sum(item_revenue) AS own
    FROM $lines GROUP BY order_id, lineitem_id
), options AS (
    SELECT order_id, lineitem_id, sum(option_revenue) AS extras, max(option_price) AS dearest
    FROM $options GROUP BY order_id, lineitem_id
)
SELECT item, count(*) AS line_count, coalesce(sum(units), 0)::BIGINT AS quantity,
    coalesce(sum(own), 0)::DOUBLE AS item_revenue, coalesce(sum(extras), 0)::DOUBLE AS option_revenue,
    (coalesce(sum(own), 0) + coalesce(sum(extras), 0))::DOUBLE AS net_revenue,
    count(*) FILTER (dearest > 0) / count(*) AS attach_rate
FROM lines LEFT JOIN options USING (order_id, lineitem_id) GROUP BY item
