-- The updates that belong to an order line; a line's latest one has the age 1.
SELECT *, row_number() OVER (
    PARTITION BY order_number, test_ordered ORDER BY changed_at DESC, update_id DESC
) AS age
FROM $distinct_updates
WHERE order_number NOTNULL AND test_ordered NOTNULL
