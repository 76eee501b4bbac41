SELECT * FROM $billable_history WHERE order_ts <= '2025-12-09 23:59:59'
