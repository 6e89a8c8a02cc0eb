SELECT * FROM $orders WHERE order_date <= DATE '2026-03-13'
