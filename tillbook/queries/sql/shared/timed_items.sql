-- Every item row with its creation time in UTC, that time's day, and its revenue.
SELECT *,
    CASE WHEN regexp_full_match(
            trim(creation_time_utc, ' '),
            '\d{4}-\d\d-\d\d([T ]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d+)?(Z|[+-]\d\d:\d\d)?)?')
        AND trim(creation_time_utc, ' ') NOT LIKE '0000%'
    THEN TRY_CAST(regexp_extract(creation_time_utc, '[\d-]{10}([T ][\d:]{8}(\.\d{1,6})?)?') AS TIMESTAMP)
        - coalesce(TRY_CAST(regexp_extract(creation_time_utc, '\+(\d\d:\d\d)', 1) || ':00' AS INTERVAL), '0 s')
        + coalesce(TRY_CAST(regexp_extract(creation_time_utc, '-(\d\d:\d\d)', 1) || ':00' AS INTERVAL), '0 s')
    END AS creation_ts,
    CAST(creation_ts AS DATE) AS order_date,
    CAST(item_price AS DECIMAL(24, 2)) * item_quantity AS item_revenue
FROM order_items
