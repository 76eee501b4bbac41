SELECT order_number, country, facility_name, created_by, payment_status, sample_category, business
FROM $labelled_dump
