SELECT order_number,
       strftime(order_ts, '%d-%b-%Y') AS order_ts,
       strftime(accession_ts, '%d-%b-%Y') AS accession_ts,
       strftime(collection_ts, '%d-%b-%Y') AS collection_ts
FROM $timed_dump
