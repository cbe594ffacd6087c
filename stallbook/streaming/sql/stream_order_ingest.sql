SELECT * EXCLUDE (source, null_columns), null_columns = '' AS accepted
FROM $checked_source_rows
WHERE source = 1
