SELECT order_number, test_ordered, amount, order_ts, accession_ts,
       coalesce(accession_ts, order_ts) AS final_ts
FROM $timed_dump
