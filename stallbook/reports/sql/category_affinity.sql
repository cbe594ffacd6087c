WITH items AS (
    SELECT *, count(*) OVER (PARTITION BY product_type) AS baskets
    FROM (
        SELECT DISTINCT customer_id, month_no, product_type
        FROM $dated_orders
        WHERE product_type IS NOT NULL
    )
)
SELECT a.product_type AS type_a, b.product_type AS type_b,
    count(*) AS baskets_both, a.baskets AS baskets_a, b.baskets AS baskets_b,
    count(*) * (SELECT count(DISTINCT (customer_id, month_no)) FROM items) / (a.baskets * b.baskets)
        AS lift
FROM items a JOIN items b USING (customer_id, month_no)
WHERE a.product_type < b.product_type
GROUP BY type_a, type_b, baskets_a, baskets_b
