SELECT order_number, order_created_raw, accession_raw, collection_raw,
       order_ts, accession_ts, collection_ts
FROM $timed_dump
