-- Without the four ids, whose new values are free.
WITH written AS $winners_with_stored_facts
SELECT * EXCLUDE (old_status, old_completion),
    TIMESTAMP '2025-02-01 03:00:00' AS load_dttm,
    if(stored_order_id IS NULL, 'inserted', 'updated') AS action
FROM written
UNION ALL BY NAME
SELECT order_id AS stored_order_id, craftsman_name, craftsman_email, product_name,
    product_description, product_price, customer_name, customer_email, order_created_date,
    order_completion_date, order_status, f.load_dttm, 'kept' AS action
FROM f_order f
LEFT JOIN d_craftsman USING (craftsman_id)
LEFT JOIN d_product USING (product_id)
LEFT JOIN d_customer USING (customer_id)
WHERE NOT EXISTS (FROM written w WHERE w.stored_order_id = f.order_id)
