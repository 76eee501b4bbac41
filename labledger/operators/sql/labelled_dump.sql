-- The dump with its times, business line and payment type.
SELECT *,
       CASE
           WHEN country IN (SELECT spelling FROM $international_countries) THEN 'International'
           WHEN facility_name = 'Institute X' OR created_by = 'bot@example.com' THEN 'Non-Service'
           WHEN payment_status = 'FOC' AND created_by SIMILAR TO 'staff[2-5]?@example\.com'
               THEN 'Non-Service'
           WHEN payment_status = 'FOC' THEN 'Service FOC'
           WHEN sample_category ILIKE '%service%' THEN 'Service'
           ELSE 'Non-Service'
       END AS business,
       CASE
           WHEN order_type LIKE '%Research%' THEN 'Other'
           WHEN 'FOC' IN (payment_status, order_type) THEN 'FOC'
           WHEN order_type = 'Retail' THEN 'B2C'
           WHEN order_type = 'MOU' THEN 'B2B'
           ELSE ''
       END AS payment_type
FROM $timed_dump
