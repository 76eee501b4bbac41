WITH totals (name, total) AS (
    SELECT 'accessioned', sum(amount) FROM $accessioned_orders
    UNION ALL SELECT 'ordered', sum(amount) FROM $open_orders
    UNION ALL SELECT 'matched', sum(amount) FROM $matched_patient_lines
    UNION ALL SELECT 'cancelled', sum(amount) FROM $cancelled_in_ordered
    UNION ALL SELECT 'duplicates', sum(amount) FROM $ordered_duplicates
)
SELECT name, coalesce(total, 0)::DECIMAL(28, 2) AS total FROM totals
