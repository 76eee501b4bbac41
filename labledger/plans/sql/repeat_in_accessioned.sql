SELECT DISTINCT patient_name, amount
FROM $accessioned_orders o
SEMI JOIN $repeat_patients r ON r.patient_name IS NOT DISTINCT FROM o.patient_name
