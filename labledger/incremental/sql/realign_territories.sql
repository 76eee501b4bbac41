WITH revised AS (
    SELECT * FROM $load_lookup_sheets
    WHERE kind = 'creator'
    QUALIFY row_number() OVER (PARTITION BY lookup_key ORDER BY file_id DESC, source_row) = 1
), managed AS (
    SELECT o.asm AS old_asm, if(r.file_id IS NULL, o.asm, r.asm) AS new_asm, amount
    FROM (SELECT DISTINCT * FROM order_dump) d
    LEFT JOIN $creator_territories o ON o.created_by IS NOT DISTINCT FROM d.created_by
    LEFT JOIN revised r ON r.lookup_key IS NOT DISTINCT FROM d.created_by
)
SELECT old_asm, new_asm, count(*) AS n_rows,
       coalesce(sum(amount), 0)::DECIMAL(28, 2) AS amount_total
FROM managed
WHERE old_asm IS DISTINCT FROM new_asm
GROUP BY ALL
