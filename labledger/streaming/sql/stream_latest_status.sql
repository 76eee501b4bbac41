SELECT order_number, test_ordered, update_id, changed_at, status_clean, patient_name, amount,
       min(changed_at) OVER line AS first_changed_at, count(*) OVER line AS n_updates
FROM $line_updates
WINDOW line AS (PARTITION BY order_number, test_ordered)
QUALIFY age = 1
