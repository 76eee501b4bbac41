SELECT strftime(order_ts, '%d-%b-%Y') AS order_date, accession_status, order_number,
       patient_name, physician_name, facility_name, asm, test_ordered, amount, payment_type
FROM $status_cohorts
WHERE cohort = 'on_hold'
