WITH history AS (
    SELECT patient_name, count(*) AS prior_rows, max(order_ts) AS last_prior_ts,
           coalesce(sum(amount), 0)::DECIMAL(28, 2) AS prior_total
    FROM $billable_history
    WHERE order_ts < '2026-01-01'
    GROUP BY patient_name
), new_orders AS (
    SELECT order_number, patient_name, min(changed_at) AS first_changed_at
    FROM order_updates ANTI JOIN order_dump USING (order_number)
    WHERE order_number NOTNULL
    GROUP BY ALL
)
SELECT * FROM new_orders JOIN history USING (patient_name)
