WITH counts AS (
    SELECT customer_id, report_period, month_no, product_type, count(*) AS n
    FROM $dated_orders
    WHERE product_type IS NOT NULL
    GROUP BY ALL
), months AS (
    SELECT customer_id, report_period, month_no,
        first(product_type ORDER BY n DESC, product_type) AS top_product_category,
        max(n) AS category_orders,
        sum(n)::BIGINT AS typed_orders
    FROM counts
    GROUP BY ALL
)
SELECT * EXCLUDE (month_no),
    lag(top_product_category) OVER (PARTITION BY customer_id ORDER BY month_no) AS previous_category
FROM months
