WITH items AS (
    SELECT 'ordered' AS part, patient_name, amount FROM $open_orders
    UNION ALL SELECT 'matched', patient_name, amount FROM $matched_patient_lines
    UNION ALL SELECT 'cancelled', patient_name, amount FROM $cancelled_in_ordered
    UNION ALL SELECT 'duplicates', patient_name, amount FROM $ordered_duplicates
)
SELECT patient_name,
       coalesce(sum(amount) FILTER (part = 'ordered'), 0)::DECIMAL(28, 2) AS ordered_total,
       coalesce(sum(amount) FILTER (part = 'matched'), 0)::DECIMAL(28, 2) AS matched_total,
       coalesce(sum(amount) FILTER (part = 'cancelled'), 0)::DECIMAL(28, 2) AS cancelled_total,
       coalesce(sum(amount) FILTER (part = 'duplicates'), 0)::DECIMAL(28, 2) AS duplicates_total,
       (count(DISTINCT part) - 1)::INTEGER AS n_reasons,
       (ordered_total - matched_total - cancelled_total - duplicates_total)::DECIMAL(28, 2)
           AS adjusted_total
FROM items
GROUP BY patient_name
HAVING n_reasons > 0
