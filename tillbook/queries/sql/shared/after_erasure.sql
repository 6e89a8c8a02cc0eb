-- The customers left once those of the enclosing statement's table "erased" have become guests.
WITH cleaned AS (
    FROM order_items ANTI JOIN erased USING (user_id)
    UNION ALL BY NAME
    SELECT * EXCLUDE (user_id, loyalty_card, item_note) FROM order_items SEMI JOIN erased USING (user_id)
), traces AS (
    SELECT user_id, count(loyalty_card) AS card_rows, count(item_note) AS note_rows FROM cleaned GROUP BY user_id
)
SELECT as_of_date, c.user_id, ltv_to_date, orders_to_date, segment, card_rows, note_rows
FROM (WITH order_items AS (FROM cleaned) FROM $rfm) c JOIN traces t ON c.user_id IS NOT DISTINCT FROM t.user_id
