WITH traded AS (
    SELECT DISTINCT restaurant_id, order_date AS day FROM $due_orders
    WHERE restaurant_id IS NOT NULL AND order_date IN (SELECT date_key FROM date_dim)
), silent AS (
    SELECT restaurant_id, unnest(generate_series(min(day), DATE '2026-03-13', INTERVAL 1 DAY))::DATE AS day
    FROM traded GROUP BY restaurant_id
    EXCEPT FROM traded
)
SELECT restaurant_id, min(day) AS gap_start, max(day) AS gap_end, count(*)::INT AS gap_days,
    gap_end = DATE '2026-03-13' AS ongoing
FROM (SELECT *, day - (row_number() OVER (PARTITION BY restaurant_id ORDER BY day))::INT AS run FROM silent)
GROUP BY restaurant_id, run HAVING count(*) >= 3
