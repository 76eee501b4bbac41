WITH aged AS (
    SELECT *, DATE '2026-01-22' - order_ts::DATE AS days
    FROM $billable_history
    WHERE status_clean IN ('Ordered', 'Collected', 'Problem Case', 'On-Hold')
)
SELECT asm, status_clean,
       CASE WHEN days > 90 THEN '91+' WHEN days > 30 THEN '31-90' WHEN days > 7 THEN '8-30'
            ELSE '1-7' END AS age_band,
       count(*) AS n_rows,
       coalesce(sum(amount), 0)::DECIMAL(28, 2) AS amount_total,
       min(order_ts) AS oldest_order_ts
FROM aged
WHERE days > 0
GROUP BY ALL
