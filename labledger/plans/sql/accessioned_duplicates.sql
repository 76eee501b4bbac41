SELECT DISTINCT patient_name, test_ordered, amount
FROM $accessioned_orders
WHERE patient_name NOTNULL
QUALIFY count(*) OVER (PARTITION BY patient_name) > 1
