SELECT DISTINCT * EXCLUDE (source) FROM $source_rows WHERE source = 2
