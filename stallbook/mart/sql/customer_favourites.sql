WITH sold AS $warehouse_orders, categories AS (
    SELECT customer_id, product_type, count(*) AS n
    FROM sold
    WHERE product_type IS NOT NULL
    GROUP BY customer_id, product_type
    QUALIFY n = max(n) OVER (PARTITION BY customer_id)
), craftsmen AS (
    SELECT customer_id, craftsman_id, count(*) AS n
    FROM sold
    GROUP BY customer_id, craftsman_id
    QUALIFY n = max(n) OVER (PARTITION BY customer_id)
)
SELECT customer_id, orders,
    min(product_type) AS top_product_category,
    coalesce(min(categories.n), 0) AS category_orders,
    count(DISTINCT product_type) AS tied_categories,
    min(craftsman_id) AS top_craftsman,
    min(craftsmen.n) AS craftsman_orders,
    count(DISTINCT craftsman_id) AS tied_craftsmen
FROM (SELECT customer_id, count(*) AS orders FROM sold GROUP BY ALL)
LEFT JOIN categories USING (customer_id)
JOIN craftsmen USING (customer_id)
GROUP BY customer_id, orders
