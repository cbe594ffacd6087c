WITH winners AS (
    SELECT *
    FROM $winning_orders
    NATURAL LEFT JOIN $craftsman_ids
    NATURAL LEFT JOIN $product_ids
    NATURAL LEFT JOIN $customer_ids
)
SELECT w.* EXCLUDE (craftsman, product, customer),
    f.order_id AS stored_order_id,
    f.order_status AS old_status,
    f.order_completion_date AS old_completion
FROM winners w
LEFT JOIN f_order f
    ON f.craftsman_id = w.craftsman AND f.product_id = w.product AND f.customer_id = w.customer
    AND f.order_created_date = w.order_created_date
