SELECT * EXCLUDE (cohort, final_ts) FROM $status_cohorts WHERE cohort = 'on_hold'
