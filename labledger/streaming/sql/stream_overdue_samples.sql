WITH changes AS $line_updates,
collections AS (
    SELECT order_number, test_ordered, min(changed_at) AS collected_at,
           collected_at + INTERVAL 72 HOURS AS due_at
    FROM changes
    WHERE status_clean = 'Collected'
    GROUP BY order_number, test_ordered
), samples AS (
    SELECT *, (
        SELECT min(changed_at) FROM changes u
        WHERE u.order_number = c.order_number AND u.test_ordered = c.test_ordered
            AND changed_at >= collected_at AND status_clean IN ('Accessioned', 'Reported')
    ) AS accessioned_at
    FROM collections c
)
SELECT * FROM samples
WHERE accessioned_at > due_at
    OR accessioned_at IS NULL AND due_at < (SELECT max(changed_at) FROM order_updates)
