SELECT * FROM $billable_orders
