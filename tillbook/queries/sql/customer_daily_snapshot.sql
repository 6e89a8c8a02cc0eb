WITH dates AS $today SELECT * FROM $snapshots
