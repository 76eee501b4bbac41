SELECT * FROM order_dump
