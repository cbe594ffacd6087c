FROM $catalogue_source_rows
