SELECT DISTINCT ON (craftsman_name, craftsman_email)
    craftsman_name, craftsman_email, order_created_date, craftsman_address, craftsman_birthday
FROM $source_rows
WHERE craftsman_name IS NOT NULL AND craftsman_email IS NOT NULL
ORDER BY ALL DESC NULLS LAST
