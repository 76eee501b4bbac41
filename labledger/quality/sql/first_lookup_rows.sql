WITH entries AS (
    SELECT 'creator' AS lookup_name, created_by AS lookup_key, source_row, asm, region
    FROM creator_lookup
    UNION ALL
    SELECT 'physician', physician_name, source_row, asm, region FROM physician_lookup
)
SELECT *, count(*) OVER entry AS n_rows, count(DISTINCT [asm, region]) OVER entry AS n_territories
FROM entries
WINDOW entry AS (PARTITION BY lookup_name, lookup_key)
QUALIFY source_row = min(source_row) OVER entry
