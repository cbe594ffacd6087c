SELECT DISTINCT customer_name, customer_email, customer_address, customer_birthday FROM $source_rows
