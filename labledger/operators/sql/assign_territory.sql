SELECT d.order_number, d.created_by, d.physician_name,
       coalesce(d.asm, p.asm) AS asm,
       coalesce(d.region, p.region) AS region,
       CASE WHEN d.asm NOTNULL THEN 'creator' WHEN p.asm NOTNULL THEN 'physician' END
           AS asm_source,
       CASE WHEN d.region NOTNULL THEN 'creator' WHEN p.region NOTNULL THEN 'physician' END
           AS region_source
FROM $join_creator_territory d
LEFT JOIN physician_lookup p ON p.physician_name IS NOT DISTINCT FROM d.physician_name
