SELECT cohort, order_number, patient_name, physician_name, facility_name, accession_status,
       test_ordered, amount, payment_type, asm, region, order_ts,
       if(cohort = 'accessioned', coalesce(accession_ts, order_ts), NULL) AS final_ts
FROM $cohort_history
WHERE cohort NOTNULL AND order_ts BETWEEN '2025-12-01' AND '2025-12-09 23:59:59'
