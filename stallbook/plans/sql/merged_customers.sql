SELECT customer_name, customer_email,
    if(fed, w.customer_address, d.customer_address) AS customer_address,
    if(fed, w.customer_birthday, d.customer_birthday) AS customer_birthday,
    if(fed, TIMESTAMP '2025-02-01 03:00:00', d.load_dttm) AS load_dttm,
    customer_id AS stored_id,
    if(fed, if(customer_id IS NULL, 'inserted', 'updated'), 'kept') AS action,
    w.customer_address IS DISTINCT FROM d.customer_address
        OR w.customer_birthday IS DISTINCT FROM d.customer_birthday AS differs
FROM d_customer d
FULL JOIN (SELECT *, true AS fed FROM $winning_customers) w USING (customer_name, customer_email)
