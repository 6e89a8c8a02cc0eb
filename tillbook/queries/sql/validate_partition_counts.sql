SELECT as_of_date, count(*) AS row_count
FROM (
    (WITH "extract" AS $today SELECT as_of_date FROM $changed_orders, "extract")
    UNION ALL (WITH "extract" AS (SELECT DATE '2026-03-14' AS day) SELECT day FROM $changed_orders, "extract")
    UNION ALL (WITH "extract" AS (SELECT DATE '2026-03-15' AS day) SELECT day FROM $changed_orders, "extract")
)
GROUP BY ALL ORDER BY as_of_date DESC
