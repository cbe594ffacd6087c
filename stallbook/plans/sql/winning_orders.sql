SELECT DISTINCT ON (1, 2, 3, 4, 5, 6, 7, 8)
    craftsman_name, craftsman_email, product_name, product_description, product_price,
    customer_name, customer_email, order_created_date, order_completion_date, order_status
FROM $accepted_orders
ORDER BY ALL DESC NULLS LAST
