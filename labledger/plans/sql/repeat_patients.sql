SELECT DISTINCT patient_name, amount
FROM $billable_orders
QUALIFY order_ts < '2025-12-01' AND max(order_ts) OVER (PARTITION BY patient_name) >= '2025-12-01'
