WITH dates AS $today
SELECT segment, count(*) AS customers FROM $rfm GROUP BY ALL ORDER BY customers DESC, segment
