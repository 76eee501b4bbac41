WITH labels AS (
    SELECT column_name, label, count(*) AS n_rows,
           regexp_replace(
               label, '^[\pZ\t-\r\x85\x1c-\x1f]+|[\pZ\t-\r\x85\x1c-\x1f]+\z', '', 'g'
           ) AS stripped
    FROM order_dump
    UNPIVOT INCLUDE NULLS (
        label FOR column_name IN (
            accession_status, country, order_type, payment_status, sample_category
        )
    )
    GROUP BY column_name, label
)
SELECT column_name, label, n_rows,
       CASE WHEN stripped = '' THEN '' ELSE array_to_string(
           [upper(run[1]) || lower(run[2:]) FOR run IN regexp_extract_all(stripped, '\pL+|\PL+')],
           ''
       ) END AS label_clean
FROM labels
