-- Rows and money behind the one as_of_date of the enclosing statement's table "dates".
SELECT as_of_date, as_of_date AS extract_date,
    (SELECT count(*) FROM order_items) AS item_rows, (SELECT count(*) FROM order_item_options) AS option_rows,
    (SELECT count(*) FROM $orders) AS orders, (SELECT count(*) FROM $snapshots) AS customers,
    due AS revenue_to_date, due AS reported_amount,
    ((SELECT coalesce(sum(item_revenue), 0) FROM $lines)
        + (SELECT coalesce(sum(option_revenue), 0) FROM $options SEMI JOIN $lines USING (order_id, lineitem_id))
    )::DOUBLE AS menu_revenue
FROM dates, (SELECT coalesce(sum(net), 0)::DOUBLE AS due FROM $orders WHERE order_date <= (FROM dates))
