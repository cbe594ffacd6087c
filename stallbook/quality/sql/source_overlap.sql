WITH sent AS (
    SELECT product_price,
        array_to_string(list_sort(list(DISTINCT source)), '+') AS sources,
        count(DISTINCT (order_completion_date, order_status)) AS states
    FROM $checked_source_rows
    WHERE null_columns = ''
    GROUP BY craftsman_name, craftsman_email, product_name, product_description, product_price,
        customer_name, customer_email, order_created_date
)
SELECT sources,
    count(*) AS orders,
    sum(product_price)::DECIMAL(25, 2) AS order_value,
    count(*) FILTER (states > 1) AS disputed_orders
FROM sent
GROUP BY ALL
