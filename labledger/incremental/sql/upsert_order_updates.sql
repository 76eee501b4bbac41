WITH latest AS (SELECT * FROM $line_updates WHERE age = 1)
SELECT *, NULL::BIGINT AS update_id
FROM order_dump ANTI JOIN latest USING (order_number, test_ordered)
UNION ALL BY NAME
SELECT * EXCLUDE (changed_at, exported_at, status_clean, age) FROM latest
