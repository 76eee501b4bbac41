WITH lines AS (
    SELECT list_position([
               'accessioned_total', 'ordered_total', 'matched_total',
               'cancelled_total', 'duplicates_total', 'adjusted_total'
           ], measure) AS line_no,
           measure, total
    FROM (UNPIVOT $revenue_summary ON COLUMNS(*) INTO NAME measure VALUE total)
)
SELECT *,
       '₹' || if(total < 0, '-', '') || format('{:,}', trunc(abs(total))::HUGEINT)
           || right(total::VARCHAR, 3) AS total_text
FROM lines
WHERE line_no NOTNULL
