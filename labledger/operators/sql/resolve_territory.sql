SELECT * EXCLUDE (asm_source, region_source) FROM $assign_territory
