WITH dates AS $last_30_days SELECT * FROM $snapshots
