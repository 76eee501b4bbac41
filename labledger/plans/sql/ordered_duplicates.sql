SELECT DISTINCT patient_name, test_ordered, amount
FROM $open_orders
WHERE patient_name NOTNULL
QUALIFY count(*) OVER (PARTITION BY patient_name) > 1
