-- Without the four ids, whose values are free.
SELECT o.*, craftsman_address, craftsman_birthday, product_type, customer_address,
    customer_birthday, TIMESTAMP '2025-02-01 03:00:00' AS load_dttm
FROM $winning_orders o
JOIN $winning_craftsmen USING (craftsman_name, craftsman_email)
JOIN $winning_products USING (product_name, product_description, product_price)
JOIN $winning_customers USING (customer_name, customer_email)
