WITH states AS (
    SELECT *
    FROM (SELECT DISTINCT changed_at::DATE AS backlog_date FROM order_updates)
    JOIN $line_updates ON changed_at::DATE <= backlog_date
    QUALIFY age = min(age) OVER (PARTITION BY backlog_date, order_number, test_ordered)
)
SELECT backlog_date, status_clean, count(*) AS n_lines,
       coalesce(sum(amount), 0)::DECIMAL(28, 2) AS amount_total
FROM states
GROUP BY ALL
