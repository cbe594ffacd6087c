WITH late AS (
    SELECT strftime(order_created_date, '%Y-%m') AS report_period,
        count(*) AS late_orders,
        sum(product_price)::DECIMAL(25, 2) AS late_spend,
        count(DISTINCT (customer_name, customer_email)) AS late_customers
    FROM $winners_with_stored_facts
    WHERE stored_order_id IS NULL AND order_created_date < DATE '2025-01-01'
    GROUP BY ALL
)
SELECT *,
    (SELECT count(*) FROM f_order WHERE strftime(order_created_date, '%Y-%m') = report_period)
        AS stored_orders
FROM late
