WITH sheets AS $load_lookup_sheets,
order_dump AS (
    SELECT * EXCLUDE (file_id) FROM $exported_rows
), creator_lookup AS (
    SELECT [file_id, source_row] AS source_row, lookup_key AS created_by, asm, region
    FROM sheets WHERE kind = 'creator'
), physician_lookup AS (
    SELECT lookup_key AS physician_name, asm, region FROM sheets WHERE kind = 'physician'
)
SELECT * FROM $revenue_summary
