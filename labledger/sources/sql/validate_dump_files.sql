WITH counted AS (
    SELECT file_id, any_value(header) AS header, count(*) - 1 AS n_records,
           count(*) FILTER (is_overlong) AS n_overlong
    FROM $csv_records
    GROUP BY file_id
), checked AS (
    SELECT file_id, n_records, n_overlong,
           -- The required headers of an order export.
           [name FOR name IN [
               'Order Number', 'Patient Name', 'Physician Full Name', 'Facility/Hospital Name',
               'Country', 'Order Created By', 'Payment Status', 'Sample Category', 'Order Type',
               'Order Created Date', 'Accession Timestamp', 'Sample Collection TimeStamp',
               'Accession Status', 'Test Ordered', 'Total Payable Amount'
           ] IF header IS NULL OR NOT list_contains(header, name)] AS missing,
           CASE
               WHEN header IS NULL THEN 'empty'
               WHEN len(missing) > 0 THEN 'missing_columns'
               WHEN list_has_any(header, ['ASM', 'Region']) THEN 'reserved_column'
               ELSE 'accepted'
           END AS verdict
    FROM dump_files LEFT JOIN counted USING (file_id)
)
SELECT file_id, verdict, coalesce(array_to_string(missing, '|'), '') AS missing_columns,
       if(verdict = 'accepted', n_records, NULL) AS n_records,
       if(verdict = 'accepted', n_overlong, NULL) AS n_overlong
FROM checked
