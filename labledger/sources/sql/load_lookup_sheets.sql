WITH dump_files AS (
    SELECT * FROM lookup_files
), records AS (
    SELECT file_id, kind, record_no, fields, [
        regexp_replace(name, '^[\pZ\t-\r\x85\x1c-\x1f]+|[\pZ\t-\r\x85\x1c-\x1f]+\z', '', 'g')
        FOR name IN header
    ] AS names
    FROM $csv_records JOIN lookup_files USING (file_id)
    WHERE record_no > 0 AND NOT is_overlong
), placed AS (
    SELECT *,
           CASE kind
               WHEN 'creator' THEN least(
                   list_position(names, 'Email - Id'), list_position(names, 'Order Created By')
               )
               WHEN 'physician' THEN least(
                   list_position(names, 'Doctor Name'), list_position(names, 'Physician Full Name')
               )
           END AS key_at,
           least(
               if(kind = 'creator', list_position(names, 'ASM NAME'), NULL),
               list_position(names, 'ASM')
           ) AS asm_at,
           list_position(names, 'Region') AS region_at
    FROM records
)
SELECT file_id, row_number() OVER (PARTITION BY file_id ORDER BY record_no) AS source_row, kind,
       fields[key_at] AS lookup_key, fields[asm_at] AS asm, fields[region_at] AS region
FROM placed
WHERE key_at NOTNULL AND (kind = 'physician' OR asm_at NOTNULL AND region_at NOTNULL)
