SELECT DISTINCT * EXCLUDE (source, null_columns) FROM $checked_source_rows WHERE null_columns = ''
