-- The item table on the day in the enclosing statement's table "extract".
WITH sent AS (SELECT * FROM order_items_delta WHERE extract_date <= (FROM "extract"))
SELECT *, DATE '2026-03-13' AS version_date FROM order_items ANTI JOIN sent USING (order_id)
UNION ALL
SELECT * EXCLUDE (extracted_at_utc) FROM sent
QUALIFY order_id IS NULL OR extract_date = max(extract_date) OVER (PARTITION BY order_id)
