SELECT * EXCLUDE (cohort) FROM $status_cohorts WHERE cohort = 'accessioned'
