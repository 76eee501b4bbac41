SELECT order_number, order_type, payment_status, payment_type FROM $labelled_dump
