WITH followed AS (
    SELECT reason, o.amount,
           CASE
               WHEN update_id IS NULL THEN 'no_update'
               WHEN status_clean IN ('Accessioned', 'Reported') THEN 'realised'
               WHEN status_clean IN ('Ordered', 'Collected') THEN 'open'
               ELSE 'other'
           END AS outcome
    FROM $doubted_rows o
    LEFT JOIN (SELECT * FROM $line_updates WHERE age = 1) USING (order_number, test_ordered)
)
SELECT reason, outcome, count(*) AS n_rows,
       coalesce(sum(amount), 0)::DECIMAL(28, 2) AS amount_total,
       count(*) / sum(count(*)) OVER (PARTITION BY reason) AS row_share
FROM followed
GROUP BY reason, outcome
