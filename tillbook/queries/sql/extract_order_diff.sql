WITH "extract" AS (SELECT DATE '2026-03-20')
SELECT * FROM $order_differences
