SELECT d.order_number, d.created_by, d.physician_name, c.asm, c.region
FROM order_dump d
LEFT JOIN $creator_territories c ON c.created_by IS NOT DISTINCT FROM d.created_by
