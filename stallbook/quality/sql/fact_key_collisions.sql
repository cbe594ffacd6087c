WITH shared AS (
    SELECT craftsman_name, craftsman_email, product_name, product_description, product_price,
        customer_name, customer_email, order_created_date,
        count(*) AS feed_rows,
        count(DISTINCT order_id) AS source_order_ids,
        count(DISTINCT (order_completion_date, order_status)) AS states
    FROM $accepted_orders
    GROUP BY ALL
    HAVING feed_rows > 1
)
SELECT * FROM shared NATURAL JOIN $winning_orders
