WITH counted AS (
    SELECT *, count(*) AS copies FROM $enrich_orders GROUP BY ALL
), numbered AS (
    SELECT *, unnest(range(copies)) AS copy_no FROM counted
)
SELECT CASE
           WHEN order_ts IS NULL THEN 'no_order_date'
           WHEN order_ts > '2025-12-09 23:59:59' THEN 'after_cutoff'
           WHEN business <> 'Service' THEN 'not_service'
           WHEN payment_type NOT IN ('B2B', 'B2C', 'Other') THEN 'not_billable_payment'
           WHEN copy_no > 0 THEN 'repeat'
           WHEN order_ts < '2025-12-01' THEN 'earlier_month'
           WHEN status_clean = 'Accessioned' THEN 'accessioned'
           WHEN status_clean IN ('Ordered', 'Collected') THEN 'ordered'
           WHEN status_clean = 'Problem Case' THEN 'problem_case'
           WHEN status_clean = 'On-Hold' THEN 'on_hold'
           ELSE 'no_cohort'
       END AS outcome,
       count(*) AS n_rows,
       coalesce(sum(amount), 0)::DECIMAL(28, 2) AS amount_total
FROM numbered
GROUP BY outcome
