WITH months AS (
    SELECT user_id, date_trunc('month', order_date)::DATE AS month, sum(net) AS net,
        month = min(month) OVER (PARTITION BY user_id) AS is_first
    FROM $due_orders GROUP BY user_id, month
), pairs AS (
    SELECT coalesce(n.month, b.month + INTERVAL 1 MONTH)::DATE AS month_start, n.net AS now, b.net AS earlier,
        n.is_first, coalesce(n.user_id, b.user_id) IS NOT NULL AS known,
        coalesce(n.net, 0) - coalesce(b.net, 0) AS change
    FROM months n
    FULL JOIN months b ON n.user_id IS NOT DISTINCT FROM b.user_id AND n.month = b.month + INTERVAL 1 MONTH
)
SELECT month_start,
    coalesce(sum(earlier), 0)::DOUBLE AS previous_revenue,
    coalesce(sum(change) FILTER (NOT known), 0)::DOUBLE AS from_guests,
    coalesce(sum(change) FILTER (known AND is_first), 0)::DOUBLE AS from_new,
    coalesce(sum(change) FILTER (known AND NOT is_first AND earlier IS NULL), 0)::DOUBLE AS from_reactivated,
    coalesce(sum(change) FILTER (known AND now IS NULL), 0)::DOUBLE AS from_lapsed,
    coalesce(sum(change) FILTER (known AND now > earlier), 0)::DOUBLE AS from_expansion,
    coalesce(sum(change) FILTER (known AND now < earlier), 0)::DOUBLE AS from_contraction,
    coalesce(sum(now), 0)::DOUBLE AS revenue
FROM pairs WHERE month_start <= DATE '2026-03-13' GROUP BY month_start
