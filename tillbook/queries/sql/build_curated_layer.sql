WITH dates AS $today
SELECT dataset, 'curated/' || if(dataset LIKE 'customer%', 'snapshots/', 'facts/') || dataset AS path,
    DATE '2026-03-13' AS as_of_date, row_count, amount
FROM $curated_totals
