WITH folded AS (
    SELECT business AS old_business, payment_type AS old_payment_type, amount,
           lower(trim(COLUMNS([
               'country', 'facility_name', 'created_by', 'payment_status', 'sample_category',
               'order_type'
           ]), ' '))
    FROM (SELECT DISTINCT * FROM $labelled_dump)
), relabelled AS (
    SELECT old_business, old_payment_type, amount,
           CASE
               WHEN country IN (SELECT lower(spelling) FROM $international_countries)
                   THEN 'International'
               WHEN facility_name = 'institute x' OR created_by = 'bot@example.com'
                   THEN 'Non-Service'
               WHEN payment_status = 'foc' AND created_by SIMILAR TO 'staff[2-5]?@example\.com'
                   THEN 'Non-Service'
               WHEN payment_status = 'foc' THEN 'Service FOC'
               WHEN sample_category LIKE '%service%' THEN 'Service'
               ELSE 'Non-Service'
           END AS new_business,
           CASE
               WHEN order_type LIKE '%research%' THEN 'Other'
               WHEN 'foc' IN (payment_status, order_type) THEN 'FOC'
               WHEN order_type = 'retail' THEN 'B2C'
               WHEN order_type = 'mou' THEN 'B2B'
               ELSE ''
           END AS new_payment_type
    FROM folded
)
SELECT * EXCLUDE (amount), count(*) AS n_rows,
       coalesce(sum(amount), 0)::DECIMAL(28, 2) AS amount_total
FROM relabelled
GROUP BY ALL
