WITH prices AS (
    SELECT product_name, product_description, product_price,
        min(product_id) AS product_id,
        min(order_created_date) AS first_order_date,
        max(order_created_date) AS last_order_date,
        count(*) AS orders
    FROM f_order JOIN d_product USING (product_id)
    WHERE order_created_date IS NOT NULL AND product_name IS NOT NULL
        AND product_description IS NOT NULL AND product_price IS NOT NULL
    GROUP BY ALL
)
SELECT * EXCLUDE (product_description),
    first_value(product_id) OVER listing AS listing_id,
    (row_number() OVER listing)::INT AS price_no,
    lag(product_price) OVER listing AS previous_price
FROM prices
WINDOW listing AS (
    PARTITION BY product_name, product_description ORDER BY first_order_date, product_price
)
