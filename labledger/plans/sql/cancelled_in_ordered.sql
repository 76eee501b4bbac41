SELECT DISTINCT patient_name, amount
FROM $open_orders
WHERE patient_name IN (SELECT patient_name FROM cancelled_patients)
