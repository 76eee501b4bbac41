SELECT order_number, patient_name, physician_name, facility_name, country, created_by,
       payment_status, sample_category, order_type, order_created_raw, accession_raw,
       collection_raw, accession_status, test_ordered, amount, remarks,
       concat_ws(
           '|',
           if(order_number IS NULL, 'no_order_number', NULL),
           if(patient_name IS NULL, 'no_patient_name', NULL),
           if(amount IS NULL, 'no_amount', NULL),
           if(amount < 0, 'negative_amount', NULL),
           if(order_ts IS NULL, 'bad_order_date', NULL),
           if(accession_raw NOTNULL AND accession_ts IS NULL, 'bad_accession_date', NULL),
           if(accession_ts::DATE < order_ts::DATE, 'accession_before_order', NULL),
           if(payment_type = '', 'no_payment_type', NULL),
           if(status_clean IN (
               'Ordered', 'Collected', 'Accessioned', 'Problem Case', 'On-Hold', 'Reported',
               'Cancelled'
           ), NULL, 'unknown_status')
       ) AS reasons
FROM $labelled_dump LEFT JOIN $clean_status USING (accession_status)
WHERE reasons <> ''
