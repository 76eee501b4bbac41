-- The billable orders of all time, with the cohort that each has in its own month.
SELECT *,
       CASE
           WHEN status_clean = 'Accessioned' THEN 'accessioned'
           WHEN status_clean IN ('Ordered', 'Collected') AND order_ts < '2026-01-22' THEN 'ordered'
           WHEN status_clean = 'Problem Case' THEN 'problem_case'
           WHEN status_clean = 'On-Hold' THEN 'on_hold'
       END AS cohort
FROM $billable_history
