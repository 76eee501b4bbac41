SELECT patient_name, min(order_ts) AS first_order_ts, max(order_ts) AS last_order_ts,
       count(DISTINCT date_trunc('month', order_ts)) AS n_months, count(*) AS n_rows,
       coalesce(sum(amount), 0)::DECIMAL(28, 2) AS amount_total,
       count(DISTINCT order_ts >= '2025-12-01') = 2 AS is_repeat
FROM $billable_orders
WHERE patient_name NOTNULL
GROUP BY patient_name
