SELECT sample_category, order_type, count(*) AS n_rows,
       coalesce(sum(amount), 0)::DECIMAL(28, 2) AS amount_total,
       coalesce(sample_category ILIKE '%service%', false) AS mentions_service,
       coalesce(order_type LIKE '%Research%', false) AS mentions_research
FROM order_dump
GROUP BY sample_category, order_type
