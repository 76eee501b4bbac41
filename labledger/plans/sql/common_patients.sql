WITH cohorts AS $status_cohorts
SELECT patient_name FROM cohorts WHERE cohort = 'accessioned' AND patient_name NOTNULL
INTERSECT
SELECT patient_name FROM cohorts WHERE cohort = 'ordered'
