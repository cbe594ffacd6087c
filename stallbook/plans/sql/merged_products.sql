SELECT product_name, product_description, product_price,
    if(fed, w.product_type, d.product_type) AS product_type,
    if(fed, TIMESTAMP '2025-02-01 03:00:00', d.load_dttm) AS load_dttm,
    product_id AS stored_id,
    if(fed, if(product_id IS NULL, 'inserted', 'updated'), 'kept') AS action,
    w.product_type IS DISTINCT FROM d.product_type AS differs
FROM d_product d
FULL JOIN (SELECT *, true AS fed FROM $winning_products) w
    USING (product_name, product_description, product_price)
