WITH physicians AS (
    SELECT region, physician_name, count(*) AS n_rows, count(DISTINCT patient_name) AS n_patients,
           coalesce(sum(amount), 0)::DECIMAL(28, 2) AS amount_total
    FROM $accessioned_orders
    WHERE physician_name NOTNULL
    GROUP BY region, physician_name
)
SELECT region,
       (row_number() OVER (PARTITION BY region ORDER BY amount_total DESC, physician_name))::INTEGER
           AS revenue_rank,
       physician_name, n_rows, n_patients, amount_total
FROM physicians
QUALIFY revenue_rank <= 10
