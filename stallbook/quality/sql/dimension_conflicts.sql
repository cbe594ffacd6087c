WITH feed AS $unified_orders, members AS (
    SELECT 'craftsman' AS dimension, craftsman_name AS name, craftsman_email AS detail,
        NULL::DECIMAL(15, 2) AS price, craftsman_address AS label, craftsman_birthday AS birthday,
        order_created_date
    FROM feed
    UNION ALL
    SELECT 'customer', customer_name, customer_email, NULL, customer_address, customer_birthday,
        order_created_date
    FROM feed
    UNION ALL
    SELECT 'product', product_name, product_description, product_price, product_type, NULL,
        order_created_date
    FROM feed WHERE product_price IS NOT NULL
)
SELECT dimension, name, detail, price,
    count(DISTINCT (label, birthday)) AS versions,
    count(*) AS feed_rows,
    max(order_created_date) AS last_order_date
FROM members
WHERE name IS NOT NULL AND detail IS NOT NULL
GROUP BY ALL
HAVING versions > 1
