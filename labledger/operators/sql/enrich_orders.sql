SELECT d.* EXCLUDE (order_ts, accession_ts, collection_ts),
       coalesce(c.asm, p.asm) AS asm,
       coalesce(c.region, p.region) AS region,
       order_ts, accession_ts, collection_ts, status_clean,
       replace(business, 'FOC', 'Foc') AS business_clean
FROM $labelled_dump d
LEFT JOIN $clean_status s ON s.accession_status = d.accession_status
LEFT JOIN $creator_territories c ON c.created_by IS NOT DISTINCT FROM d.created_by
LEFT JOIN physician_lookup p ON p.physician_name IS NOT DISTINCT FROM d.physician_name
