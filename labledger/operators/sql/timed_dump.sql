-- The dump with its three times.
SELECT d.*, o.ts AS order_ts, a.ts AS accession_ts, c.ts AS collection_ts
FROM order_dump d
LEFT JOIN $readable_times o ON o.text = d.order_created_raw
LEFT JOIN $readable_times a ON a.text = d.accession_raw
LEFT JOIN $readable_times c ON c.text = d.collection_raw
