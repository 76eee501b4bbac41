SELECT if(reason = 'none', 'expected', reason) AS outcome, count(*) AS n_rows,
       coalesce(sum(amount), 0)::DECIMAL(28, 2) AS amount_total
FROM $doubted_rows
GROUP BY reason
