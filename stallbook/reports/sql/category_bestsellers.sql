WITH sales AS (
    SELECT year(order_created_date)::INT AS order_year, product_type, product_id, product_name,
        count(*) AS orders,
        count(DISTINCT customer_id) AS customers,
        sum(amount)::DECIMAL(25, 2) AS turnover
    FROM $dated_orders
    WHERE product_type IS NOT NULL
    GROUP BY ALL
)
SELECT *,
    (row_number() OVER (
        PARTITION BY order_year, product_type ORDER BY orders DESC, turnover DESC, product_id
    ))::INT AS position
FROM sales
QUALIFY position <= 10
