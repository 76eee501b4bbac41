SELECT DISTINCT patient_name, test_ordered, amount
FROM $status_cohorts
WHERE cohort IN ('accessioned', 'ordered') AND patient_name NOTNULL
QUALIFY count(DISTINCT cohort) OVER (PARTITION BY patient_name) = 2
