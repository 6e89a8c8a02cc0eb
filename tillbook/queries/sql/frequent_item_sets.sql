WITH RECURSIVE contents AS (
    SELECT DISTINCT order_id, item FROM $lines WHERE item IS NOT NULL
), total AS (
    SELECT count(DISTINCT order_id) AS n FROM contents
), supported AS (
    SELECT order_id, item, n, count(*) OVER (PARTITION BY item) / n AS share FROM contents, total
), occurrences AS (
    SELECT order_id, [item] AS items, share AS independent FROM supported
    UNION ALL
    SELECT order_id, list_append(items, item), independent * share
    FROM occurrences JOIN supported USING (order_id)
    WHERE len(items) < 4 AND item > items[-1]
    QUALIFY count(*) OVER (PARTITION BY occurrences.items, item) >= greatest(5, n / 2000)
)
SELECT array_to_string(items, ' | ') AS item_set, len(items)::INT AS set_size, count(*) AS baskets,
    baskets / n AS support, support / min(independent) AS lift
FROM occurrences, total WHERE len(items) > 1 GROUP BY items, n
