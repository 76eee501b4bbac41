WITH order_dump AS $ingest_dump_files,
labelled AS $labelled_dump,
layouts AS (
    SELECT file_id, count(*) AS n, regexp_replace(
        regexp_replace(order_created_raw, '[0-9]', '9', 'g'), '[A-Za-z]', 'A', 'g'
    ) AS layout
    FROM labelled
    WHERE order_ts ISNULL AND order_created_raw NOTNULL
    GROUP BY ALL
), counted AS (
    SELECT file_id, count(*) AS n, count(order_created_raw) AS n_texts, count(order_ts) AS n_dated,
           sum(amount) FILTER (
               order_ts ISNULL AND business = 'Service' AND payment_type IN ('B2B', 'B2C', 'Other')
           ) AS at_stake
    FROM labelled
    GROUP BY file_id
)
SELECT file_id, coalesce(n, 0) AS n_rows, coalesce(n - n_texts, 0) AS n_missing,
       coalesce(n_texts - n_dated, 0) AS n_unreadable,
       coalesce(at_stake, 0)::DECIMAL(28, 2) AS undated_total, top_layout,
       CASE
           WHEN n ISNULL THEN 'no_rows'
           WHEN n_dated = 0 THEN 'undated'
           WHEN n_dated < n THEN 'partly_dated'
           ELSE 'dated'
       END AS verdict
FROM (SELECT file_id FROM $validate_dump_files WHERE verdict = 'accepted')
LEFT JOIN counted USING (file_id)
LEFT JOIN (
    SELECT file_id, first(layout ORDER BY n DESC, layout) AS top_layout FROM layouts GROUP BY ALL
) USING (file_id)
