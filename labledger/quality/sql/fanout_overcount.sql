WITH order_rows AS (
    SELECT * EXCLUDE (asm, region), count(*) - 1 AS extra FROM $billable_orders GROUP BY ALL
)
SELECT physician_name, count(*) AS n_orders, sum(extra)::BIGINT AS n_extra_rows,
       coalesce(sum(amount * extra), 0)::DECIMAL(28, 2) AS extra_amount
FROM order_rows
WHERE extra > 0
GROUP BY physician_name
