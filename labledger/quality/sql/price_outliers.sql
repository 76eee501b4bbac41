SELECT order_number, test_ordered, payment_type, amount,
       quantile_disc(amount, 0.5) OVER (PARTITION BY test_ordered, payment_type) AS usual_amount
FROM (SELECT DISTINCT * FROM $labelled_dump)
WHERE test_ordered NOTNULL AND amount > 0
QUALIFY amount > 3 * usual_amount::DECIMAL(28, 2) OR 3 * amount::DECIMAL(28, 2) < usual_amount
