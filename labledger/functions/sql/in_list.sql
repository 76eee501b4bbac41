SELECT country, count(*) AS n_rows, coalesce(sum(amount), 0)::DECIMAL(28, 2) AS amount_total,
       coalesce(country IN (SELECT spelling FROM $international_countries), false)
           AS is_international
FROM order_dump
GROUP BY country
