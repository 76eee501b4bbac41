SELECT * FROM $reconcile_month WHERE dataset_no <= 4
