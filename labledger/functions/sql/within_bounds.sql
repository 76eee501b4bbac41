SELECT * FROM $in_month WHERE day(order_ts) <= 9
