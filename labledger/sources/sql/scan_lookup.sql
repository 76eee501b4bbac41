SELECT row_number() OVER () AS source_row,
       if(list_contains(tokens, physician_name), NULL, physician_name) AS physician_name,
       if(list_contains(tokens, asm), NULL, asm) AS asm,
       if(list_contains(tokens, region), NULL, region) AS region
FROM (SELECT *, $missing_value_tokens AS tokens FROM physician_lookup)
