WITH dates AS $today
SELECT * EXCLUDE (as_of_date) FROM $locations ORDER BY revenue_to_date DESC, restaurant_id NULLS LAST LIMIT 25
