WITH RECURSIVE dates AS $month_ends, rfm AS $rfm, spend AS (
    SELECT user_id, last_day(order_date) AS month_end, sum(net) AS net FROM $customer_orders GROUP BY ALL
), moves AS (
    SELECT a.segment, b.segment AS next_segment, count(*) AS n, coalesce(sum(net), 0)::DOUBLE AS revenue
    FROM rfm a JOIN rfm b ON a.user_id = b.user_id AND b.as_of_date = last_day(a.as_of_date + 1)
    LEFT JOIN spend s ON s.user_id = b.user_id AND s.month_end = b.as_of_date
    GROUP BY ALL
), future AS (
    SELECT segment, 1 AS months_ahead, sum(n)::BIGINT AS observations, sum(revenue) / sum(n) AS expected_revenue
    FROM moves GROUP BY segment
    UNION ALL
    SELECT m.segment, step, sum(n)::BIGINT, sum(revenue + n * coalesce(f.expected_revenue, 0)) / sum(n)
    FROM moves m LEFT JOIN future f ON f.segment = m.next_segment,
        (SELECT max(months_ahead) + 1 AS step FROM future)
    WHERE step <= 12 GROUP BY m.segment, step
)
SELECT * FROM future
