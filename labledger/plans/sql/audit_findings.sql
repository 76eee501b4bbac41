WITH findings (audit_name, n_rows) AS (
    SELECT 'matched_patient_lines', count(*) FROM $matched_patient_lines
    UNION ALL SELECT 'ordered_duplicates', count(*) FROM $ordered_duplicates
    UNION ALL SELECT 'accessioned_duplicates', count(*) FROM $accessioned_duplicates
    UNION ALL SELECT 'cancelled_in_ordered', count(*) FROM $cancelled_in_ordered
    UNION ALL SELECT 'repeat_patients', count(*) FROM $repeat_patients
    UNION ALL SELECT 'repeat_in_accessioned', count(*) FROM $repeat_in_accessioned
    UNION ALL SELECT 'repeat_in_ordered', count(*) FROM $repeat_in_ordered
)
SELECT *, n_rows = 0 AS is_clean FROM findings
