SELECT customer_id,
    nullif(lower(trim(customer_name, ' ')), '') AS name,
    nullif(lower(trim(customer_email, ' ')), '') AS email,
    nullif(customer_birthday, DATE '1900-01-01') AS birthday
FROM d_customer
