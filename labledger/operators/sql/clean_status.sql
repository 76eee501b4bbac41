SELECT label AS accession_status, label_clean AS status_clean, n_rows
FROM $clean_label
WHERE column_name = 'accession_status'
