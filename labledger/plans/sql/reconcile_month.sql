WITH datasets (dataset, dataset_no, n_rows, amount_total) AS (
    SELECT 'accessioned', 1, count(*), sum(amount) FROM $report_accessioned
    UNION ALL SELECT 'ordered', 2, count(*), sum(amount) FROM $report_ordered
    UNION ALL SELECT 'problem_case', 3, count(*), sum(amount) FROM $report_problem_case
    UNION ALL SELECT 'on_hold', 4, count(*), sum(amount) FROM $report_on_hold
    UNION ALL SELECT 'raw_dump', 5, count(*), sum(amount) FROM order_dump
    UNION ALL SELECT 'enriched', 6, count(*), sum(amount) FROM $enrich_orders
    UNION ALL SELECT 'cancelled', 7, count(*), sum(amount) FROM $cancelled_in_ordered
)
SELECT dataset, dataset_no,
       n_rows > 0 OR dataset NOT IN ('problem_case', 'on_hold', 'cancelled') AS written,
       n_rows, coalesce(amount_total, 0)::DECIMAL(28, 2) AS amount_total
FROM datasets
