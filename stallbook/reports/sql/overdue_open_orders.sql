WITH sold AS $dated_orders, limits AS (
    SELECT product_type, list_sort(list(lead_days))[(9 * count(*) + 9) // 10] AS limit_days
    FROM sold
    WHERE lead_days >= 0
    GROUP BY product_type
)
SELECT order_id, craftsman_id, customer_id, product_type, order_status,
    date_diff('day', order_created_date, DATE '2025-01-01')::INT AS age_days, limit_days
FROM sold JOIN limits USING (product_type)
WHERE order_status IN ('created', 'in progress', 'delivery') AND age_days > limit_days
