WITH scoped_rows AS (
    SELECT region AS scope, * FROM $status_cohorts WHERE cohort IN ('accessioned', 'ordered')
), scopes AS (
    SELECT DISTINCT scope FROM scoped_rows
)
SELECT * RENAME (scope AS region) FROM $summary_per_scope
