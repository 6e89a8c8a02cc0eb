SELECT *, DATE '2026-03-13' AS as_of_date FROM $order_table
