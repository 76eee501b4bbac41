-- Every name in any table, with its lower-cased form that has single spaces.
WITH names AS (
    SELECT unnest([patient_name, physician_name, created_by]) AS name FROM order_dump
    UNION SELECT created_by FROM creator_lookup
    UNION SELECT physician_name FROM physician_lookup
    UNION SELECT patient_name FROM cancelled_patients
)
SELECT name, trim(regexp_replace(lower(name), '[\pZ\t-\r\x85]+', ' ', 'g'), ' ') AS form
FROM names
