WITH mix AS (
    SELECT date_trunc('month', order_ts)::DATE AS order_month, business, payment_type,
           count(*) AS n_rows, coalesce(sum(amount), 0)::DECIMAL(28, 2) AS amount_total
    FROM (SELECT DISTINCT * FROM $labelled_dump)
    WHERE order_ts NOTNULL
    GROUP BY ALL
)
SELECT m.*, m.n_rows / sum(m.n_rows) OVER (PARTITION BY m.order_month) AS row_share,
       p.amount_total AS previous_total
FROM mix m
LEFT JOIN mix p ON p.business = m.business AND p.payment_type = m.payment_type
    AND p.order_month + INTERVAL 1 MONTH = m.order_month
