WITH forms AS (
    SELECT name AS patient_name, form FROM $loose_names WHERE form <> ''
), listed AS (
    SELECT form, min(patient_name) AS listed_name
    FROM cancelled_patients JOIN forms USING (patient_name)
    GROUP BY form
)
SELECT patient_name, listed_name, count(*) AS n_rows,
       coalesce(sum(amount), 0)::DECIMAL(28, 2) AS amount_total
FROM $open_orders
JOIN forms USING (patient_name)
JOIN listed USING (form)
ANTI JOIN cancelled_patients USING (patient_name)
GROUP BY ALL
