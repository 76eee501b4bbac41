WITH texts AS (
    SELECT column_name, text
    FROM order_dump
    UNPIVOT INCLUDE NULLS (
        text FOR column_name IN (order_created_raw, accession_raw, collection_raw)
    )
)
SELECT column_name,
       count(*) FILTER (text IS NULL) AS n_missing,
       count(ts) AS n_readable,
       count(text) FILTER (ts IS NULL) AS n_unreadable,
       min(ts) AS earliest_ts,
       max(ts) AS latest_ts
FROM texts LEFT JOIN $readable_times USING (text)
GROUP BY column_name
