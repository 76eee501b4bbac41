SELECT * EXCLUDE (extra) FROM $exported_rows
