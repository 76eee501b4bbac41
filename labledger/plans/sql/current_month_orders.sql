SELECT * FROM $billable_orders WHERE order_ts >= '2025-12-01'
