SELECT customer_name, customer_email, min(customer_id) AS customer FROM d_customer GROUP BY ALL
