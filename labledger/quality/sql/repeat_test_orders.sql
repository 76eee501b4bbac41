WITH test_orders AS (
    SELECT patient_name, test_ordered, order_number, min(order_ts) AS order_ts
    FROM $timed_dump
    GROUP BY ALL
)
SELECT *, lag(order_number) OVER series AS previous_order_number,
       date_diff('second', lag(order_ts) OVER series, order_ts) AS gap_seconds
FROM test_orders
WHERE COLUMNS(*) NOTNULL
WINDOW series AS (PARTITION BY patient_name, test_ordered ORDER BY order_ts, order_number)
QUALIFY gap_seconds <= 30 * 24 * 3600
