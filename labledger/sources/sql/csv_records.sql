-- The records of dump_files, each with its file's header; the header itself is number 0.
WITH files AS (
    SELECT file_id, $missing_value_tokens AS tokens, [
        regexp_replace(line, '\r\z', '')
        FOR line IN regexp_extract_all(
            regexp_replace(content, '^\x{feff}', ''), '("[^"]*"|[^"\n])+'
        )
        IF line <> chr(13)
    ] AS records
    FROM dump_files
), records AS (
    SELECT file_id, tokens, unnest(records) AS record,
           generate_subscripts(records, 1) - 1 AS record_no
    FROM files
), split AS (
    SELECT *, [
        if(starts_with(field, '"'), replace(field[2:-2], '""', '"'), field)
        FOR field IN regexp_extract_all(record || ',', '("(?:[^"]|"")*"|[^,]*),', 1)
    ] AS texts
    FROM records
)
SELECT r.file_id, r.record_no, h.texts AS header, len(r.texts) > len(h.texts) AS is_overlong,
       [if(list_contains(r.tokens, text), NULL, text) FOR text IN r.texts] AS fields
FROM split r JOIN split h ON h.file_id = r.file_id AND h.record_no = 0
