WITH scopes AS (
    SELECT make_date(2025, 12, day) AS scope FROM range(1, 32) days (day)
), scoped_rows AS (
    SELECT *
    FROM scopes JOIN $cohort_history
        ON order_ts::DATE BETWEEN '2025-12-01' AND if(cohort = 'ordered', scope - 1, scope)
)
SELECT * RENAME (scope AS run_date) FROM $summary_per_scope
