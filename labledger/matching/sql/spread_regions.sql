WITH RECURSIVE practices AS (
    SELECT DISTINCT physician_name, facility_name
    FROM order_dump
    WHERE physician_name <> 'Self Referral'
), colleagues AS (
    SELECT DISTINCT a.physician_name, b.physician_name AS colleague
    FROM practices a JOIN practices b USING (facility_name)
), reached (physician_name, region, hops) USING KEY (physician_name) AS (
    SELECT physician_name, arg_min(region, source_row), 0
    FROM physician_lookup
    WHERE region NOTNULL AND physician_name NOTNULL
    GROUP BY physician_name
    UNION ALL
    SELECT colleague, min(region), min(hops) + 1
    FROM reached JOIN colleagues USING (physician_name)
    WHERE colleague NOT IN (SELECT physician_name FROM recurring.reached)
    GROUP BY colleague
)
SELECT DISTINCT physician_name, region, hops
FROM practices LEFT JOIN reached USING (physician_name)
WHERE hops IS DISTINCT FROM 0
