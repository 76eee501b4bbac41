WITH RECURSIVE names AS (
    SELECT DISTINCT facility_name, patient_name, form
    FROM order_dump JOIN $loose_names ON name = patient_name
    WHERE facility_name NOTNULL AND form <> ''
), links AS (
    SELECT facility_name, a.patient_name, b.patient_name AS other_name
    FROM names a JOIN names b USING (facility_name)
    -- levenshtein counts bytes, so it only narrows the pairs; the list compares code points.
    WHERE CASE WHEN levenshtein(a.form, b.form) <= 4 THEN list_bool_or([
        a.form[:i] = b.form[:i] AND list_has_any(
            [a.form[i + 1:], a.form[i + 2:]], [b.form[i + 1:], b.form[i + 2:]]
        )
        FOR i IN range(length(a.form) + 1)
    ]) END
), reached AS (
    SELECT * FROM links
    UNION
    SELECT r.facility_name, r.patient_name, l.other_name
    FROM reached r
    JOIN links l ON l.facility_name = r.facility_name AND l.patient_name = r.other_name
)
SELECT facility_name, patient_name, min(other_name) AS cluster_name, count(*) AS cluster_size
FROM reached
GROUP BY facility_name, patient_name
HAVING cluster_size > 1
