SELECT DISTINCT * EXCLUDE (source) FROM $source_rows
