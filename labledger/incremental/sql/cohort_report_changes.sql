WITH updated AS (
    SELECT * EXCLUDE (update_id) FROM $upsert_order_updates
), both_runs AS (
    SELECT false AS is_after, * FROM $status_cohorts
    UNION ALL
    (WITH order_dump AS (FROM updated) SELECT true, * FROM $status_cohorts)
), compared AS (
    SELECT cohort, order_number, test_ordered,
           count(*) FILTER (NOT is_after) AS rows_before,
           count(*) FILTER (is_after) AS rows_after,
           coalesce(sum(amount) FILTER (NOT is_after), 0)::DECIMAL(28, 2) AS amount_before,
           coalesce(sum(amount) FILTER (is_after), 0)::DECIMAL(28, 2) AS amount_after
    FROM both_runs
    GROUP BY ALL
)
SELECT cohort, order_number, test_ordered,
       CASE 0 WHEN rows_before THEN 'added' WHEN rows_after THEN 'removed' ELSE 'changed' END
           AS change_kind,
       rows_before, rows_after, amount_before, amount_after
FROM compared
WHERE rows_before <> rows_after OR amount_before <> amount_after
