SELECT d.order_number, d.created_by, d.physician_name,
       p.asm AS asm_fallback, p.region AS region_fallback
FROM order_dump d
LEFT JOIN physician_lookup p ON p.physician_name IS NOT DISTINCT FROM d.physician_name
