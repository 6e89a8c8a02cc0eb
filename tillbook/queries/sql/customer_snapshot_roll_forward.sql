(WITH "extract" AS (SELECT DATE '2026-03-14') FROM $changed_snapshot)
UNION ALL (WITH "extract" AS (SELECT DATE '2026-03-15') FROM $changed_snapshot)
UNION ALL (WITH "extract" AS (SELECT DATE '2026-03-16') FROM $changed_snapshot)
