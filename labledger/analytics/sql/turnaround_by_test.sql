WITH timed AS (
    SELECT test_ordered,
           date_diff('second', order_ts, collection_ts) AS order_to_collection,
           date_diff('second', collection_ts, accession_ts) AS collection_to_accession,
           date_diff('second', order_ts, accession_ts) AS order_to_accession
    FROM (SELECT DISTINCT * FROM $timed_dump)
), stages AS (
    SELECT test_ordered, stage,
           count(*) FILTER (seconds >= 0) AS n_timed,
           count(*) FILTER (seconds < 0) AS n_negative,
           list(seconds ORDER BY seconds) FILTER (seconds >= 0) AS waits
    FROM (UNPIVOT timed ON COLUMNS(* EXCLUDE (test_ordered)) INTO NAME stage VALUE seconds)
    GROUP BY ALL
)
SELECT * EXCLUDE (waits), waits[(n_timed + 1) // 2] AS p50_seconds,
       waits[(9 * n_timed + 9) // 10] AS p90_seconds, waits[-1] AS max_seconds
FROM stages
