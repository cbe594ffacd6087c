WITH days AS (
    SELECT customer_name, customer_email, order_created_date AS valid_from,
        max(customer_address) AS customer_address
    FROM $unified_orders
    WHERE customer_name IS NOT NULL AND customer_email IS NOT NULL
        AND customer_address IS NOT NULL AND order_created_date IS NOT NULL
    GROUP BY ALL
), moves AS (
    SELECT *
    FROM days
    QUALIFY customer_address IS DISTINCT FROM
        lag(customer_address) OVER (PARTITION BY customer_name, customer_email ORDER BY valid_from)
)
SELECT *, (row_number() OVER history)::INT AS version, lead(valid_from) OVER history AS valid_to
FROM moves
WINDOW history AS (PARTITION BY customer_name, customer_email ORDER BY valid_from)
