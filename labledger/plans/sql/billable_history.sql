-- The billable orders of all time.
SELECT DISTINCT *
FROM $enrich_orders
WHERE business = 'Service' AND payment_type IN ('B2B', 'B2C', 'Other') AND order_ts NOTNULL
