WITH checked AS (
    SELECT *, 2 AS source,
        if(EXISTS (
            FROM s2_products p WHERE p.product_id = o.product_id AND p.craftsman_id = o.craftsman_id
        ), '', 's2_products') AS missing
    FROM s2_orders o
    UNION ALL BY NAME
    SELECT *, 3 AS source,
        concat_ws(',',
            if(craftsman_id IN (SELECT craftsman_id FROM s3_craftsmen), NULL, 's3_craftsmen'),
            if(customer_id IN (SELECT customer_id FROM s3_customers), NULL, 's3_customers')
        ) AS missing
    FROM s3_orders
    UNION ALL BY NAME
    SELECT *, 4 AS source,
        if(customer_id IN (SELECT customer_id FROM s4_customers), '', 's4_customers') AS missing
    FROM s4_orders
)
SELECT source, order_id, order_created_date, craftsman_id, product_id, customer_id, missing
FROM checked
WHERE missing <> ''
