-- Without order_id, whose new values are free.
WITH winners AS (
    SELECT DISTINCT ON (1, 2, 3, 4)
        product AS product_id, craftsman AS craftsman_id, customer AS customer_id,
        order_created_date, order_completion_date, order_status, true AS fed
    FROM $resolved_source_rows
    WHERE source = 1 AND product IS NOT NULL AND craftsman IS NOT NULL AND customer IS NOT NULL
        AND order_created_date IS NOT NULL
    ORDER BY ALL DESC NULLS LAST
)
SELECT order_id AS stored_order_id, product_id, craftsman_id, customer_id, order_created_date,
    if(fed, w.order_completion_date, f.order_completion_date) AS order_completion_date,
    if(fed, w.order_status, f.order_status) AS order_status,
    if(fed, if(order_id IS NULL, 'inserted', 'updated'), 'kept') AS action
FROM f_order f FULL JOIN winners w USING (product_id, craftsman_id, customer_id, order_created_date)
