WITH gaps AS (
    SELECT unnest(['creator', 'physician']) AS lookup_name,
           unnest([created_by, physician_name]) AS lookup_key, amount
    FROM $billable_orders
    WHERE asm IS NULL OR region IS NULL
), entries AS (
    SELECT * FROM $first_lookup_rows LEFT JOIN $loose_names ON name = lookup_key
), explained AS (
    SELECT lookup_name, lookup_key, amount,
           CASE
               WHEN EXISTS (
                   FROM entries e
                   WHERE e.lookup_name = g.lookup_name
                       AND e.lookup_key IS NOT DISTINCT FROM g.lookup_key
               ) THEN 'incomplete'
               WHEN EXISTS (FROM entries e WHERE e.lookup_name = g.lookup_name AND e.form = n.form)
                   THEN 'spelling'
               ELSE 'absent'
           END AS cause
    FROM gaps g LEFT JOIN $loose_names n ON name = lookup_key
)
SELECT * EXCLUDE (amount), count(*) AS n_rows,
       coalesce(sum(amount), 0)::DECIMAL(28, 2) AS amount_total
FROM explained
GROUP BY ALL
