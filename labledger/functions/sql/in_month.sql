SELECT order_number, test_ordered, amount, order_ts, accession_ts
FROM $timed_dump
WHERE year(order_ts) = 2025 AND month(order_ts) = 12
