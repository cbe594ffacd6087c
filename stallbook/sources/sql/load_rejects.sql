SELECT DISTINCT * EXCLUDE (source) FROM $checked_source_rows WHERE null_columns <> ''
