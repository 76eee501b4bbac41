WITH counts AS (
    SELECT patient_name,
           count(*) FILTER (cohort = 'accessioned') AS n_accessioned,
           count(*) FILTER (cohort = 'ordered') AS n_ordered
    FROM $status_cohorts
    WHERE patient_name NOTNULL
    GROUP BY patient_name
), flagged AS (
    SELECT *,
           least(n_accessioned, n_ordered) > 0 AS is_matched,
           greatest(n_accessioned, n_ordered) > 1 AS is_duplicate,
           n_ordered > 0
               AND EXISTS (FROM cancelled_patients c WHERE c.patient_name = counts.patient_name)
               AS is_cancelled
    FROM counts
)
SELECT * FROM flagged WHERE is_matched OR is_duplicate OR is_cancelled
