SELECT order_number, count(*) AS n_rows, count(DISTINCT patient_name) AS n_patients,
       count(DISTINCT order_ts) AS n_order_times,
       min(order_ts) AS first_order_ts, max(order_ts) AS last_order_ts
FROM $timed_dump
WHERE order_number NOTNULL
GROUP BY order_number
HAVING n_patients > 1 OR n_order_times > 1
