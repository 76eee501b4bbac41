-- Each account's earliest lookup row.
SELECT created_by, asm, region FROM creator_lookup
QUALIFY source_row = min(source_row) OVER (PARTITION BY created_by)
