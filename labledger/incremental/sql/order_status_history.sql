WITH marked AS (
    SELECT *, [status_clean] IS DISTINCT FROM lag([status_clean]) OVER (
        PARTITION BY order_number, test_ordered ORDER BY age DESC
    ) AS opens
    FROM $line_updates
), numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (
        PARTITION BY order_number, test_ordered ORDER BY age DESC
    ) AS spell_no
    FROM marked
), spells AS (
    SELECT order_number, test_ordered, spell_no::INTEGER AS spell_no, status_clean,
           min(changed_at) AS valid_from, count(*) AS n_updates
    FROM numbered
    GROUP BY ALL
)
SELECT * EXCLUDE (n_updates),
       lead(valid_from) OVER (PARTITION BY order_number, test_ordered ORDER BY spell_no)
           AS valid_to,
       n_updates
FROM spells
