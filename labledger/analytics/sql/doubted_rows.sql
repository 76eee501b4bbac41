-- Each open row of the month with the first reason to doubt it.
SELECT order_number, test_ordered, amount,
       CASE
           WHEN patient_name IS NULL THEN 'none'
           WHEN patient_name IN (SELECT patient_name FROM cancelled_patients) THEN 'cancelled'
           WHEN bool_or(cohort = 'accessioned') OVER line THEN 'already_accessioned'
           WHEN row_number() OVER (line ORDER BY order_number NULLS LAST) > 1 THEN 'surplus_copy'
           ELSE 'none'
       END AS reason
FROM $status_cohorts
WHERE cohort IN ('accessioned', 'ordered')
WINDOW line AS (PARTITION BY patient_name, test_ordered, amount)
QUALIFY cohort = 'ordered'
