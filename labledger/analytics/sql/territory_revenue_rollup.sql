SELECT (3 - grouping(region) - grouping(asm) - grouping(payment_type))::INTEGER AS depth,
       region, asm, payment_type, count(*) AS n_rows,
       coalesce(sum(amount) FILTER (cohort = 'accessioned'), 0)::DECIMAL(28, 2)
           AS accessioned_total,
       coalesce(sum(amount) FILTER (cohort = 'ordered'), 0)::DECIMAL(28, 2)
           AS ordered_total,
       coalesce(sum(amount) FILTER (cohort = 'problem_case'), 0)::DECIMAL(28, 2)
           AS problem_case_total,
       coalesce(sum(amount) FILTER (cohort = 'on_hold'), 0)::DECIMAL(28, 2)
           AS on_hold_total
FROM $status_cohorts
GROUP BY ROLLUP (region, asm, payment_type)
