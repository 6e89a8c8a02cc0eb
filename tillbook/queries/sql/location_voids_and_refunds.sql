WITH monthly AS (
    SELECT restaurant_id, date_trunc('month', order_date)::DATE AS month_start, count(*) AS line_count,
        count(*) FILTER (item_quantity = 0) AS voided_lines,
        count(*) FILTER (item_price = 0 AND item_quantity > 0) AS free_lines,
        count(*) FILTER (item_revenue < 0) AS refunded_lines,
        coalesce(-sum(item_revenue) FILTER (item_revenue < 0), 0)::DOUBLE AS refunded_amount
    FROM $lines WHERE order_date <= DATE '2026-03-13' GROUP BY restaurant_id, month_start
), shares AS (
    SELECT *, (voided_lines + free_lines + refunded_lines) / line_count AS adjusted_share,
        sum(voided_lines + free_lines + refunded_lines) OVER whole / sum(line_count) OVER whole AS chain_share
    FROM monthly WINDOW whole AS (PARTITION BY month_start)
)
SELECT *, (adjusted_share - chain_share) / nullif(sqrt(chain_share * (1 - chain_share) / line_count), 0) AS surprise
FROM shares
