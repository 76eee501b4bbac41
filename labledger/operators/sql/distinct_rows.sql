SELECT DISTINCT physician_name, asm, region FROM physician_lookup
