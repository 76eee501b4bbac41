WITH marked AS (
    SELECT *, exported_at > changed_at + INTERVAL 24 HOURS AS is_late FROM $distinct_updates
)
SELECT date_trunc('hour', changed_at) AS hour_start, status_clean,
       count(*) FILTER (NOT is_late) AS n_updates,
       coalesce(sum(amount) FILTER (NOT is_late), 0)::DECIMAL(28, 2) AS amount_total,
       count(*) FILTER (is_late) AS n_late
FROM marked
GROUP BY ALL
