WITH stored (dimension, stored_id, name, detail, price, used) AS (
    SELECT 'craftsman', craftsman_id, craftsman_name, craftsman_email, NULL::DECIMAL(15, 2),
           craftsman_id IN (SELECT craftsman_id FROM f_order) FROM d_craftsman
    UNION ALL
    SELECT 'product', product_id, product_name, product_description, product_price,
           product_id IN (SELECT product_id FROM f_order) FROM d_product
    UNION ALL
    SELECT 'customer', customer_id, customer_name, customer_email, NULL,
           customer_id IN (SELECT customer_id FROM f_order) FROM d_customer
), sent (dimension, name, detail, price) AS (
    SELECT 'craftsman', craftsman_name, craftsman_email, NULL::DECIMAL(15, 2) FROM $winning_craftsmen
    UNION ALL
    SELECT 'product', product_name, product_description, product_price FROM $winning_products
    UNION ALL
    SELECT 'customer', customer_name, customer_email, NULL FROM $winning_customers
)
SELECT * EXCLUDE (used), if(used, 'retained', 'purged') AS action FROM stored
UNION ALL BY NAME
SELECT *, 'inserted' AS action
FROM (FROM sent EXCEPT SELECT dimension, name, detail, price FROM stored WHERE used)
