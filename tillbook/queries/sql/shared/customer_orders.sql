SELECT * FROM $due_orders WHERE user_id IS NOT NULL
