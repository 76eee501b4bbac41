-- The sound records of the accepted exports, with all their texts by header in extra.
WITH texts AS (
    SELECT file_id,
           fields[list_position(header, 'Order Number')] AS order_number,
           fields[list_position(header, 'Patient Name')] AS patient_name,
           fields[list_position(header, 'Physician Full Name')] AS physician_name,
           fields[list_position(header, 'Facility/Hospital Name')] AS facility_name,
           fields[list_position(header, 'Country')] AS country,
           fields[list_position(header, 'Order Created By')] AS created_by,
           fields[list_position(header, 'Payment Status')] AS payment_status,
           fields[list_position(header, 'Sample Category')] AS sample_category,
           fields[list_position(header, 'Order Type')] AS order_type,
           fields[list_position(header, 'Order Created Date')] AS order_created_raw,
           fields[list_position(header, 'Accession Timestamp')] AS accession_raw,
           fields[list_position(header, 'Sample Collection TimeStamp')] AS collection_raw,
           fields[list_position(header, 'Accession Status')] AS accession_status,
           fields[list_position(header, 'Test Ordered')] AS test_ordered,
           fields[list_position(header, 'Total Payable Amount')] AS amount,
           fields[list_position(header, 'Remarks')] AS remarks,
           list_sort([
               [name, fields[list_position(header, name)]] FOR name IN list_distinct(header)
               IF name <> 'Total Payable Amount' AND fields[list_position(header, name)] NOTNULL
           ]) AS extra
    FROM $csv_records JOIN $validate_dump_files USING (file_id)
    WHERE verdict = 'accepted' AND record_no > 0 AND NOT is_overlong
)
SELECT * REPLACE (
    CASE WHEN regexp_full_match(amount, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
        THEN try_cast(trim(amount) AS DECIMAL(18, 2))
    END AS amount
)
FROM texts
