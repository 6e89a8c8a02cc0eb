WITH dates AS $month_ends SELECT * FROM $rfm_table
