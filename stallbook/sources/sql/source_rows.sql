SELECT *, 1 AS source FROM s1_orders
UNION ALL BY NAME
SELECT *, 2 AS source FROM s2_orders JOIN s2_products USING (product_id, craftsman_id)
UNION ALL BY NAME
SELECT *, 3 AS source
FROM s3_orders JOIN s3_craftsmen USING (craftsman_id) JOIN s3_customers USING (customer_id)
UNION ALL BY NAME
SELECT *, 4 AS source FROM s4_orders JOIN s4_customers USING (customer_id)
