SELECT *, count(*) AS n_copies FROM order_dump GROUP BY ALL
