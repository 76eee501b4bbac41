SELECT * FROM physician_lookup
QUALIFY source_row = min(source_row) OVER (PARTITION BY physician_name)
