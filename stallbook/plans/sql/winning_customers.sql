SELECT DISTINCT ON (customer_name, customer_email)
    customer_name, customer_email, order_created_date, customer_address, customer_birthday
FROM $source_rows
WHERE customer_name IS NOT NULL AND customer_email IS NOT NULL
ORDER BY ALL DESC NULLS LAST
