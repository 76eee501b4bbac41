SELECT c.region AS creator_region, p.region AS physician_region, count(*) AS n_rows,
       count(DISTINCT d.physician_name) AS n_physicians,
       coalesce(sum(amount), 0)::DECIMAL(28, 2) AS amount_total
FROM (SELECT DISTINCT * FROM order_dump) d
JOIN $creator_territories c ON c.created_by IS NOT DISTINCT FROM d.created_by
JOIN $first_row_per_key p ON p.physician_name IS NOT DISTINCT FROM d.physician_name
WHERE c.region <> p.region
GROUP BY ALL
