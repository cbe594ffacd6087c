SELECT DISTINCT craftsman_name, craftsman_email, craftsman_address, craftsman_birthday
FROM $source_rows
