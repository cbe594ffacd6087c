SELECT order_created_date, product_type,
    count(*) AS orders,
    sum(coalesce(product_price, 0))::DECIMAL(25, 2) AS turnover,
    round(turnover * 0.1, 2)::DECIMAL(25, 2) AS platform_money
FROM f_order JOIN d_product USING (product_id)
WHERE order_created_date IS NOT NULL
GROUP BY order_created_date, product_type
