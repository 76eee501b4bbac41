WITH items AS (
    SELECT DISTINCT order_ts, order_number, test_ordered, amount
    FROM $billable_orders
    WHERE amount > 0
), running AS (
    SELECT *, (sum(amount) OVER (
        ORDER BY order_ts, order_number NULLS FIRST, test_ordered NULLS FIRST, amount
    ))::DECIMAL(28, 2) AS running_total
    FROM items
)
SELECT *,
       (floor(running_total)::HUGEINT // 1000000
           - floor(running_total - amount)::HUGEINT // 1000000)::BIGINT AS n_marks
FROM running
WHERE n_marks > 0
