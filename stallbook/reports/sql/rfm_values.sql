SELECT customer_id,
    date_diff('day', max(order_created_date), DATE '2025-01-01')::INT AS recency_days,
    count(*) AS orders,
    sum(amount)::DECIMAL(25, 2) AS spend
FROM $warehouse_orders
WHERE order_created_date < DATE '2025-01-01'
GROUP BY customer_id
