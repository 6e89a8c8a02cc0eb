WITH dates AS (SELECT date_key AS as_of_date FROM date_dim WHERE date_key <= DATE '2026-03-13')
SELECT * FROM $locations
