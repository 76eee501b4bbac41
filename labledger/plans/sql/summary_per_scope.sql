-- The seven measures for each row of "scopes", from the cohort rows in "scoped_rows".
WITH flagged AS (
    SELECT scope, cohort, patient_name, test_ordered, amount,
           patient_name NOTNULL AND count(DISTINCT cohort) OVER patient = 2 AS is_matched,
           patient_name NOTNULL AND cohort = 'ordered'
               AND count(*) FILTER (cohort = 'ordered') OVER patient > 1 AS is_duplicate,
           cohort = 'ordered'
               AND patient_name IN (SELECT patient_name FROM cancelled_patients) AS is_cancelled
    FROM scoped_rows
    WHERE cohort IN ('accessioned', 'ordered')
    WINDOW patient AS (PARTITION BY scope, patient_name)
), items AS (
    SELECT scope, cohort AS part, patient_name, test_ordered, amount FROM flagged
    UNION ALL
    SELECT DISTINCT scope, 'matched', patient_name, test_ordered, amount
    FROM flagged WHERE is_matched
    UNION ALL
    SELECT DISTINCT scope, 'cancelled', patient_name, NULL, amount
    FROM flagged WHERE is_cancelled
    UNION ALL
    SELECT DISTINCT scope, 'duplicates', patient_name, test_ordered, amount
    FROM flagged WHERE is_duplicate
)
SELECT s.scope,
       coalesce(sum(amount) FILTER (part = 'accessioned'), 0)::DECIMAL(28, 2) AS accessioned_total,
       coalesce(sum(amount) FILTER (part = 'ordered'), 0)::DECIMAL(28, 2) AS ordered_total,
       coalesce(sum(amount) FILTER (part = 'matched'), 0)::DECIMAL(28, 2) AS matched_total,
       coalesce(sum(amount) FILTER (part = 'cancelled'), 0)::DECIMAL(28, 2) AS cancelled_total,
       coalesce(sum(amount) FILTER (part = 'duplicates'), 0)::DECIMAL(28, 2) AS duplicates_total,
       (matched_total + cancelled_total + duplicates_total)::DECIMAL(28, 2) AS deductions,
       (ordered_total - deductions)::DECIMAL(28, 2) AS adjusted_total
FROM scopes s LEFT JOIN items i ON i.scope IS NOT DISTINCT FROM s.scope
GROUP BY s.scope
