WITH keys AS (
    SELECT 'craftsman' AS dimension, craftsman_name AS name, craftsman_email AS detail,
        NULL::DECIMAL(15, 2) AS price, (SELECT max(craftsman_id) FROM d_craftsman) AS last_id
    FROM $merged_craftsmen WHERE action = 'inserted'
    UNION ALL
    SELECT 'product', product_name, product_description, product_price,
        (SELECT max(product_id) FROM d_product)
    FROM $merged_products WHERE action = 'inserted'
    UNION ALL
    SELECT 'customer', customer_name, customer_email, NULL,
        (SELECT max(customer_id) FROM d_customer)
    FROM $merged_customers WHERE action = 'inserted'
)
SELECT dimension,
    coalesce(last_id, 0) + row_number() OVER (PARTITION BY dimension ORDER BY name, detail, price)
        AS new_id,
    name, detail, price
FROM keys
