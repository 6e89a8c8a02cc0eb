WITH dates AS $today FROM $dashboard
