WITH scopes AS (SELECT 'all' AS scope),
     scoped_rows AS (SELECT 'all' AS scope, * FROM $status_cohorts)
SELECT * EXCLUDE (scope) FROM $summary_per_scope
