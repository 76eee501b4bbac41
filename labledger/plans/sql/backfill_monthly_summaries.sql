WITH scoped_rows AS (SELECT date_trunc('month', order_ts)::DATE AS scope, * FROM $cohort_history),
     scopes AS (SELECT DISTINCT scope FROM scoped_rows)
SELECT * RENAME (scope AS order_month) FROM $summary_per_scope
