SELECT order_number, test_ordered, amount,
       '₹' || if(amount < 0, '-', '') || format('{:,}', trunc(abs(amount))::HUGEINT)
           || right(amount::VARCHAR, 3) AS amount_text
FROM order_dump
