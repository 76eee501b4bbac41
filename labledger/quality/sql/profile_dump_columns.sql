WITH cells AS (
    SELECT *, if(column_name = 'amount', NULL, value) AS text,
           regexp_full_match(text, '[\pZ\t-\r\x85]*') AS is_blank,
           regexp_matches(text, '^[\pZ\t-\r\x85]|[\pZ\t-\r\x85]\z') AND NOT is_blank AS is_padded
    FROM (SELECT COLUMNS(*)::VARCHAR FROM order_dump)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
)
SELECT column_name,
       count(cells.column_name) - count(value) AS n_null,
       count(DISTINCT value) AS n_distinct,
       if(column_name = 'amount', NULL, count(*) FILTER (is_blank)) AS n_blank,
       if(column_name = 'amount', NULL, count(*) FILTER (is_padded)) AS n_padded,
       max(length(text))::INTEGER AS max_length
FROM (DESCRIBE order_dump) LEFT JOIN cells USING (column_name)
GROUP BY column_name
