WITH visits AS (
    SELECT *, date_trunc('month', min(order_ts) OVER (PARTITION BY patient_name))::DATE
        AS first_month
    FROM $billable_orders
    WHERE patient_name NOTNULL
), returns AS (
    SELECT first_month, date_diff('month', first_month, order_ts)::INTEGER AS months_later,
           count(DISTINCT patient_name) AS n_patients,
           coalesce(sum(amount), 0)::DECIMAL(28, 2) AS amount_total
    FROM visits
    GROUP BY ALL
)
SELECT r.*, r.n_patients / s.n_patients AS retention
FROM returns r JOIN returns s ON s.first_month = r.first_month AND s.months_later = 0
