SELECT region, cohort, count(*) AS n_rows, count(DISTINCT patient_name) AS n_patients,
       coalesce(sum(amount), 0)::DECIMAL(28, 2) AS amount_total
FROM $status_cohorts
GROUP BY region, cohort
