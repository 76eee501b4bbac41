SELECT * EXCLUDE (file_id), min(file_id) AS first_file_id, count(DISTINCT file_id) AS n_files
FROM $ingest_dump_files
GROUP BY ALL
