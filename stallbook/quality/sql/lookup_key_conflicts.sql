WITH entries AS (
    SELECT 's2_products' AS table_name, product_id, craftsman_id, NULL::BIGINT AS customer_id,
        dense_rank() OVER (ORDER BY t) AS version
    FROM s2_products t WHERE product_id IS NOT NULL AND craftsman_id IS NOT NULL
    UNION ALL
    SELECT 's3_craftsmen', NULL, craftsman_id, NULL, dense_rank() OVER (ORDER BY t)
    FROM s3_craftsmen t WHERE craftsman_id IS NOT NULL
    UNION ALL
    SELECT 's3_customers', NULL, NULL, customer_id, dense_rank() OVER (ORDER BY t)
    FROM s3_customers t WHERE customer_id IS NOT NULL
    UNION ALL
    SELECT 's4_customers', NULL, NULL, customer_id, dense_rank() OVER (ORDER BY t)
    FROM s4_customers t WHERE customer_id IS NOT NULL
), uses (table_name, ids) AS (
    SELECT 's2_products', [product_id, craftsman_id, NULL] FROM s2_orders
    UNION ALL
    SELECT 's3_craftsmen', [NULL, craftsman_id, NULL] FROM s3_orders
    UNION ALL
    SELECT 's3_customers', [NULL, NULL, customer_id] FROM s3_orders
    UNION ALL
    SELECT 's4_customers', [NULL, NULL, customer_id] FROM s4_orders
), repeated AS (
    SELECT * EXCLUDE (version), count(*) AS copies, count(DISTINCT version) AS versions
    FROM entries
    GROUP BY ALL
    HAVING copies > 1
)
SELECT r.*, count(u.table_name) AS order_rows
FROM repeated r
LEFT JOIN uses u
    ON u.table_name = r.table_name
    AND u.ids IS NOT DISTINCT FROM [product_id, craftsman_id, customer_id]
GROUP BY ALL
